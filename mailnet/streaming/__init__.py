"""Structured Streaming jobs that keep network tables current as mail arrives."""
