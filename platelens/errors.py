"""Errors that stop a job before it publishes anything."""


class FeedError(ValueError):
    """A feed cannot be used: unknown format, unreadable file, conflicting or missing headers."""


class ValidationError(ValueError):
    """Rows or venues violate the constraints of the published outputs."""


class CommitConflict(RuntimeError):
    """Another writer committed to the same output first, or with different settings."""
