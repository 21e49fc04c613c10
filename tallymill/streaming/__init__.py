"""Structured Streaming jobs that incrementally update output tables as extract files arrive."""
