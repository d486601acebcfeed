"""Incremental processing that keeps results up to date as crawls arrive."""
