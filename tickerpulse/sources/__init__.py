"""Readers and writers: tables, the post topic, the raw feed, the listing CSV, the mention store."""
