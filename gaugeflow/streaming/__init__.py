"""Structured Streaming jobs: stage ingest, daily and hourly means, late readings, crest alerts and
inundation updates."""
