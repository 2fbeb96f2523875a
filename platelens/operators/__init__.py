"""Core transformations from a raw feed to clean inspections, days, visits and scored venues."""
