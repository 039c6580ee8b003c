"""Exceptions that abort a job before it overwrites any output."""


class SaleclockError(Exception):
    """Base class for all errors raised explicitly by this package."""


class MissingTablesError(SaleclockError, FileNotFoundError):
    """One or more input tables do not exist."""

    def __init__(self, root: str, names: list[str]):
        super().__init__(f"Missing tables in {root}: {', '.join(names)}")
        self.names = names


class DuplicateKeyError(SaleclockError):
    """A table contains duplicate values for a key that must be unique."""


class RejectedDocumentsError(SaleclockError):
    """Documents failed source validation during a strict load."""


class FailedChecksError(SaleclockError):
    """The analysis tables failed a data quality check and were not published."""


class SharedStorageError(SaleclockError):
    """The session runs on a cluster but has no shared storage directory configured."""


class CheckpointMismatchError(SaleclockError):
    """A stream's batch IDs are behind those already written to its sink table."""


class NotConvergedError(SaleclockError):
    """An iterative fit reached its iteration limit without converging."""
