"""Sinks for publishing results to output directories and merging rows into their tables."""
