"""Batch jobs: each reads stored tables, applies operators and writes stored tables."""
