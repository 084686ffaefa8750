"""Readers and writers: input tables, landing zones and lake tables."""
