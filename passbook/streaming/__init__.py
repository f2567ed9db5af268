"""Structured Streaming jobs. Each can be stopped at any time and restarted with the same output directory."""
