"""Structured Streaming jobs with state kept in a checkpoint folder."""
