"""Batch jobs that publish full releases, standalone exports and persistent tables."""
