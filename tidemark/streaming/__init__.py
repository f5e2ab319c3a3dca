"""Structured Streaming jobs: landing-folder ingest, quarantine, rolling text
files, resumable counters, upserted tables and keyed state with timers."""
