"""Incremental, restartable versions of the ingest and panel jobs."""
