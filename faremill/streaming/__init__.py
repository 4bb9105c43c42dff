"""Structured Streaming jobs that process landing files exactly once across restarts."""
