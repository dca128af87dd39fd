"""Structured Streaming jobs over the ledgers."""
