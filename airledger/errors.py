"""Non-retryable errors caused by the data."""


class DataError(Exception):
    """Base class for data problems that prevent a job from continuing."""


class MissingSourceError(DataError):
    """A required source file has not landed."""


class UnreadableSourceError(DataError):
    """A source file exists but cannot be read in full."""


class StaleSourceError(DataError):
    """A raw table is too stale to build models from."""


class ConstraintError(DataError):
    """Rows violate a constraint of the target table."""


class MissingColumnError(ConstraintError):
    """A source file is missing a column of the target table."""


class FailedChecksError(DataError):
    """A model failed one of its data tests."""
