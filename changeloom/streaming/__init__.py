"""Structured Streaming jobs for ingestion and downstream table maintenance."""
