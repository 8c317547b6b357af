"""I/O for input tables, stored tables, text files, a database and scratch storage."""
