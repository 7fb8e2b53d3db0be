"""Batch jobs that read directories or tables and publish their results."""
