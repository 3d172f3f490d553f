"""Structured Streaming jobs: legs and daily flows kept current as export files arrive."""
