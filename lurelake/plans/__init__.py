"""Batch jobs: each reads a store, applies operators and writes the result."""
