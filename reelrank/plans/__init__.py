"""Batch jobs: each reads tables from a store, applies operators and commits the results."""
