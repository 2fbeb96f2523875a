"""Datasets served by the lookup page: places, searches, result cards and histories."""
