"""Exception types that callers can handle separately."""


class ShutterhouseError(Exception):
    """Base class for all Shutterhouse exceptions."""


class SchemaMismatchError(ShutterhouseError):
    """A source or stored table does not match its declared schema."""


class MissingFeedError(ShutterhouseError):
    """An import was given no feed, or a path that does not exist."""


class ConstraintError(ShutterhouseError):
    """Rows violate a constraint, so nothing was committed."""


class CalendarGapError(ShutterhouseError):
    """The calendar dimension is missing a date required by the load."""


class ConcurrentWriteError(ShutterhouseError):
    """Another writer committed to the same table first."""


class RunOrderError(ShutterhouseError):
    """A run is out of chronological order or would skip an unfinished run."""


class LoadStopped(ShutterhouseError):
    """A load stopped at the point requested by the caller. Rerun it to resume."""
