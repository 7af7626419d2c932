"""Structured Streaming jobs that update the warehouse's ``live`` tables as files arrive."""
