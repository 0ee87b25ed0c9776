"""Exceptions raised to fail a job that would otherwise produce incorrect results."""


class OrderloomError(Exception):
    """Base class for all orderloom exceptions."""


class SourceNotFoundError(OrderloomError, FileNotFoundError):
    """A source table does not exist at the given location."""


class MissingColumnsError(OrderloomError, ValueError):
    """A source table is missing required columns."""


class RepeatedKeyError(OrderloomError, ValueError):
    """A key that must be unique has duplicate values."""


class IncompleteTableError(OrderloomError, RuntimeError):
    """A stored table is missing or its write has not completed."""


class UnorderedSourceError(OrderloomError, ValueError):
    """Tie-breaking depends on source row order, but the source is unordered."""


class NotConvergedError(OrderloomError, RuntimeError):
    """A model did not converge within the maximum number of iterations."""
