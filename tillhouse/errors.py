"""Exceptions that abort a job."""


class IntegrityError(RuntimeError):
    """A job's output failed its integrity check."""


class IncompleteTableError(RuntimeError):
    """A table is still being written, or its write was interrupted."""
