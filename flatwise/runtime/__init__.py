"""Sessions, shared storage and concurrent job submission."""
