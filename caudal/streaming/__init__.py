"""Structured Streaming consumers built from the batch operators."""
