"""Readers for warehouse tables, feeds on disk and raw file contents stored in tables."""
