"""Exceptions raised by jobs for invalid, insufficient or incomplete data."""


class InvalidInputError(ValueError):
    """Raised for a malformed line or invalid row in strict mode, or for label outliers that would distort a fit."""


class InsufficientDataError(ValueError):
    """Raised when there are no rows to train or validate a model on."""


class IncompleteOutputError(FileNotFoundError):
    """Raised when a model, table or predictions directory is missing or only partially written."""
