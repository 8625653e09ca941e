"""Structured Streaming jobs that keep the bar and metric tables current."""
