"""Structured Streaming ingest jobs for traffic, weather and street-map messages."""
