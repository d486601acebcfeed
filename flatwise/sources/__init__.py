"""Readers for tables and delivered files, and writers for results."""
