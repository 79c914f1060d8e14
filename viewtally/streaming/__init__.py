"""Structured Streaming jobs: continuous ingest, live reports kept current by
keyed upserts, crawler alerts, sessions and de-duplication.

Every job keeps its progress and state in a checkpoint folder, so a restart
resumes where it stopped without losing or double counting rows.
"""
