"""Prepare text corpora for language model training. Nothing else in flatwise depends on this."""
