"""Structured Streaming jobs that keep output tables current across restarts."""
