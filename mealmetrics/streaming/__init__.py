"""Structured Streaming versions of the ingest, cleaning, ledger and running-total jobs."""
