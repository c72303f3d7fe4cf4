"""Idempotent batch jobs that connect operators to inputs and stored tables."""
