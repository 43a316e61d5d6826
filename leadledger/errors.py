"""Custom exceptions raised by the jobs."""


class JobError(RuntimeError):
    """Base class for job errors. A failure never leaves a table partially updated."""


class InvalidRunError(JobError, ValueError):
    """The dates of a run are inconsistent."""


class InvalidAccountError(JobError, ValueError):
    """The list of ad accounts is malformed."""


class UnknownTableError(JobError):
    """The requested table does not exist in the warehouse."""


class MissingColumnsError(JobError):
    """A source or target is missing required columns."""


class IncompleteLoadError(JobError):
    """A strict ad load found cabinet-days without a complete fetch. The others were loaded."""


class NullKeyError(JobError):
    """A strict sync found rows with a null key."""


class ReconciliationError(JobError):
    """The totals of the two marts do not match."""


class ConcurrentWriteError(JobError):
    """Another job changed a table between this job's read and its commit."""


class CompactionError(JobError):
    """The compacted files do not contain the same rows as the original files."""


class ChangedSettingsError(JobError):
    """The rules or a manually maintained list have changed since the table was built."""


class ForeignCheckpointError(JobError):
    """A stream's checkpoint does not match the one used to write its tables."""


class ExportError(JobError):
    """The rows in the target database do not exactly match the exported rows."""
