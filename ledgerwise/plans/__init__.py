"""Composed plans: reports, analytics, models, batch jobs and incremental tables."""
