"""Exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """Raised when a required input is missing, incomplete or has no usable files."""


class DataQualityError(ValueError):
    """Raised in strict mode for data quality issues that a normal run would tolerate."""
