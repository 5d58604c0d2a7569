"""Pipelines: the checked full load, the insert-only refresh and publishing for SQL users."""
