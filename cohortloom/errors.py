"""Exceptions that jobs report as readable messages instead of Spark stack traces."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class SegmentationError(Exception):
    """Base class for all errors raised explicitly by this library."""


class ConfigurationError(SegmentationError):
    """A required setting is missing or invalid."""


class InvalidSourceError(SegmentationError):
    """An input table failed validation."""


class NotEnoughDataError(SegmentationError):
    """There are too few customers for the requested model or report."""


class ModelNotFoundError(SegmentationError):
    """No complete model exists at the expected location."""


class TableTooLargeError(SegmentationError):
    """A table that must be small, such as the list of segments, exceeds its row limit."""


# Exceptions raised by missing, unreachable or corrupt data. Caught by steps that can recover.
DATA_ERRORS = (SegmentationError, PySparkException, Py4JJavaError, OSError, ValueError)


def describe_error(error: Exception) -> str:
    """Return the error type and the first line of its message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    first_line, _, _ = message.strip().partition("\n")
    return f"{type(error).__name__}: {first_line}"
