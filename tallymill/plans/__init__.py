"""Predefined queries that apply operators to the extracts in a data directory."""
