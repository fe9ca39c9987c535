"""Exceptions for errors that callers can handle."""


class WebvaneError(Exception):
    """A job cannot run with the given data, parameters or session."""


class NoSnapshotError(WebvaneError):
    """A source table is missing a snapshot that the job requires."""


class MissingTableError(WebvaneError):
    """A table that an upstream job should have written does not exist."""
