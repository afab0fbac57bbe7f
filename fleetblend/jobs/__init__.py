"""Batch jobs. Each takes a ``Client``, writes its results, and is safe to rerun after any interruption."""
