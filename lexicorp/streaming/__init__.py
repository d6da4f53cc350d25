"""Structured Streaming jobs over article files arriving in delivery order."""
