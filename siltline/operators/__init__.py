"""Reusable DataFrame transformations, independent of storage and task orchestration."""
