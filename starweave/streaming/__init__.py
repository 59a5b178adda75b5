"""Structured Streaming application of the order change feed."""
