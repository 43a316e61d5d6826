"""Batch jobs that write to the warehouse, and the nightly cycle that runs them in order."""
