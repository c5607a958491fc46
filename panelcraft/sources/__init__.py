"""Readers and writers: raw tables, delivered CSV files, CSV outputs."""
