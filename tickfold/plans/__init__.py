"""Batch jobs. Each reads its sources, updates the target and returns a report."""
