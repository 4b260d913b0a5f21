"""Exception types that callers may want to handle separately."""

from collections.abc import Mapping


class RollbookError(Exception):
    """Base class for all Rollbook exceptions."""


class SourceError(RollbookError):
    """A source is missing, unreadable or lacks a required column."""


class InvalidBatchError(RollbookError):
    """A batch violates a table constraint, so no rows were written."""

    def __init__(self, message: str, rows_attempted: int | None = None):
        super().__init__(message)
        self.rows_attempted = rows_attempted


class KeyConflictError(InvalidBatchError):
    """A batch has keys that already exist in the table under a year it does not overwrite."""


class WriterMismatchError(RollbookError):
    """A stream tried to write to a table owned by batch loads, or vice versa."""


class WriteConflictError(RollbookError):
    """A concurrent writer modified the table first; retry the load."""


class RefreshFailed(RollbookError):
    """At least one source failed. The rest were loaded; ``outcomes`` has every source's status."""

    def __init__(self, outcomes: Mapping[str, str]):
        self.outcomes = dict(outcomes)
        self.failed = [
            source for source, outcome in outcomes.items() if outcome == "failure"
        ]
        super().__init__(f"failed sources: {', '.join(self.failed)}")
