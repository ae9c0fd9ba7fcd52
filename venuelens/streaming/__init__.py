"""Streaming jobs that update tables as files arrive and restart without data loss or duplicates."""
