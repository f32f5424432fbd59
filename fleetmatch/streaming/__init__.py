"""Structured Streaming jobs over the ride request stream."""
