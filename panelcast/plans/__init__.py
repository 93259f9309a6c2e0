"""Batch jobs. Each reads its inputs, overwrites any previous run's outputs, and returns its result."""
