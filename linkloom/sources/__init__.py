"""Readers and writers for dumps, tab-separated files, tables and shared scratch space."""
