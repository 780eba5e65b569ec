"""Structured Streaming jobs that keep the lake layers up to date between nightly runs."""
