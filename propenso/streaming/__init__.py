"""Structured Streaming jobs that keep features, predictions and monitoring tables current."""
