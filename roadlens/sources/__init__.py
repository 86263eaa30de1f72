"""Readers and writers: raw report feeds, the change feed, hotspot exports and CSV reports."""
