"""Batch jobs. Each chains operators, writes to a workspace and is safe to rerun."""
