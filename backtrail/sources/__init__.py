"""Readers for event tables, text files and planning tables."""
