"""Idempotent table and file sinks that are safe to retry after a failure."""
