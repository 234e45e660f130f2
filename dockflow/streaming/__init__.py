"""Structured Streaming variants of the ledger load and the hourly delta."""
