"""Errors that callers are expected to handle."""

# Error message for jobs that require per-key ordering; formatted with the out-of-order ``seq``.
OUT_OF_ORDER_MESSAGE = (
    "seq %d arrived after a higher seq of the same key; deliver the input in seq order"
)


class NotReadyError(RuntimeError):
    """Raised when a job's results are requested before it has written any."""


class StatementError(ValueError):
    """Raised when a SQL statement is not a single read-only query."""


class OrderError(RuntimeError):
    """Raised when a row arrives in a later batch than a row it must precede."""


class SchemaError(ValueError):
    """Raised when a record schema is unknown or incompatible with the requested operation."""
