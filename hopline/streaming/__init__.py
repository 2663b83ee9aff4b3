"""Checkpointed file streams: ingest, findings, current state, summary and watermarked counts."""
