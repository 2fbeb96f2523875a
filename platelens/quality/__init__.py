"""Data quality checks on feeds, deliveries and venue documents. Each returns a findings table."""
