"""Readers and writers for input tables, raw files and result tables."""
