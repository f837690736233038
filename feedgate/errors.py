"""Exceptions raised by feedgate."""


class FeedgateError(Exception):
    """Base class that lets callers distinguish feedgate errors from Spark errors."""


class ConfigurationError(FeedgateError, ValueError):
    """Raised when a rule set, argument or session setting is invalid."""


class ChecksFailed(FeedgateError):
    """Raised when a report contains checks that did not pass and the caller asked to stop on failure."""


class CopyMismatch(FeedgateError):
    """Raised when a copy differs from its source, possibly because the source changed during the copy."""


class DestinationExists(FeedgateError, FileExistsError):
    """Raised when a write would overwrite existing output that the caller did not allow it to replace."""
