"""Readers and writers: stored tables, CSV exports and landed JSON payloads."""
