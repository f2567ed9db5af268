"""Batch jobs: each reads its inputs, runs operators and commits its output tables."""
