"""Readers and writers: archive tables, JSON Lines, text, CSV lookups, collections."""
