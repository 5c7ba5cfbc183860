"""Structured Streaming jobs that keep the corpus results current as lines arrive."""
