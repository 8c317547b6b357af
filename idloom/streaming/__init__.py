"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

A feed line can arrive days late or be redelivered and must still be counted exactly once, so
no watermark is safe. Deduplication state is therefore persisted in stored tables partitioned
by run, rather than in streaming state, which would grow without bound.

Jobs that match IDs index the scope once at startup.
"""
