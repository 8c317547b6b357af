"""Lightweight statistical models for IDs and feeds.

Each model is a frequency table, trained with aggregations and applied with joins. The models are
deterministic and interpretable, so a curator can see why an ID received its score.
"""
