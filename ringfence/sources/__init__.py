"""Readers and writers for input tables, delivered files, saved models and job outputs."""
