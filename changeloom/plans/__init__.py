"""Batch jobs that combine operators with storage."""
