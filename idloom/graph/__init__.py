"""Algorithms on the bipartite ID-entity graph. Its edges are *pairs*: rows that link an `id` to an `entity`."""
