"""Reusable DataFrame -> DataFrame building blocks of the store's jobs."""
