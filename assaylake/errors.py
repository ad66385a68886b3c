"""Exceptions that callers can handle."""


class StudyError(Exception):
    """Base class for errors that abort a job and leave the study unchanged."""


class StudyNotFound(StudyError):
    """No study exists at the given location."""


class StudyNotEmpty(StudyError):
    """The load requires an empty study, but the target already contains rows."""


class UnknownTable(StudyError):
    """The study has no table with the given name."""


class DeliveryInvalid(StudyError):
    """A strict load encountered an invalid line."""


class NotConverged(StudyError):
    """An iterative fit did not converge within the iteration limit."""


class ConcurrentUpdate(StudyError):
    """Another writer modified a table used by this transaction. It is safe to retry."""
