"""Readers of raw dumps and sinks for derived tables."""
