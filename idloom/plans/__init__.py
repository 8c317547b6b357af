"""Multi-step workflows that modify stored tables: the load and its variants."""
