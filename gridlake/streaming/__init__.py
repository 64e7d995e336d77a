"""Structured Streaming jobs that maintain the lake micro-batch by micro-batch."""
