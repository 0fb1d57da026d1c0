"""Streaming jobs that ingest new files incrementally and resume from their checkpoint on rerun."""
