"""Exceptions that callers can catch and handle."""


class PickMetricsError(Exception):
    """Base class for all errors raised by this package."""


class MissingColumnsError(PickMetricsError, ValueError):
    """An input is missing required columns."""


class UnsupportedFormatError(PickMetricsError, ValueError):
    """A path's file extension is not a supported read or write format."""


class UnreadableDeliveryError(PickMetricsError, ValueError):
    """A delivery of picks could not be fully read. None of its rows were loaded."""


class ConcurrentWriteError(PickMetricsError, RuntimeError):
    """A concurrent writer modified the table first. No data was lost; retry the job."""


class IncompleteReportError(PickMetricsError, LookupError):
    """The requested report's export never started or did not complete."""


class UnexpectedContentError(PickMetricsError, FileExistsError):
    """A path contains data other than what the job expects to read or overwrite."""


class NoSharedFolderError(PickMetricsError, RuntimeError):
    """A cluster session is not configured with a directory accessible to all executors."""
