"""Parquet tables that are updated incrementally by batch or streaming jobs.

Each increment has a name and is applied exactly once. It is committed only after all its files are written, and
the writes are idempotent, so a job interrupted at any point can simply reapply the increment.
Each table supports only one writer at a time.
"""
