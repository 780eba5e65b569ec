"""Exceptions that abort a job before it can corrupt a stored table."""


class LauterError(Exception):
    """Base class for errors raised by this library."""


class CrawlFailedError(LauterError):
    """No crawl of the source could be read to completion."""


class SnapshotNotFoundError(LauterError, FileNotFoundError):
    """Bronze holds no finished snapshot."""


class EmptySnapshotError(LauterError):
    """A snapshot has no records, so publishing it would erase the tables made from it."""


class CorruptSnapshotError(LauterError):
    """A snapshot has truncated JSON or missing files."""


class TableNotFoundError(LauterError, FileNotFoundError):
    """A job's input table has never been published."""


class VerificationError(LauterError):
    """Newly written files do not contain the expected data."""


class MissingSettingError(LauterError):
    """A required path or other setting was not provided."""


class PartitionValueTooLongError(LauterError):
    """A country or state value is too long for a partition directory name."""
