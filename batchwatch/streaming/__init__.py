"""Structured Streaming jobs: validate and profile deliveries as they land."""
