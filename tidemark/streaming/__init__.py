"""Structured Streaming jobs that follow the landing folder as files arrive."""
