"""Structured Streaming jobs that keep staging and KPI tables current as files arrive."""
