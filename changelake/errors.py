"""Exceptions for expected job failures, as opposed to crashes."""


class JobError(RuntimeError):
    """Base class for expected job failures."""


class MissingTableError(JobError, KeyError):
    """A required table has not been written yet."""


class ConcurrentRunError(JobError):
    """Another job is writing to the warehouse."""


class MissingCheckpointError(JobError):
    """A stream's tables exist but its checkpoint is missing, so new batches would be mistaken for replays."""


class VerificationError(JobError):
    """A rewritten table failed verification and was not published."""


class MalformedLineError(JobError):
    """Strict ingestion found a line that is not a single JSON object. Earlier files have already been loaded."""

    def __init__(self, object_name: str, line_no: int):
        super().__init__(f"line {line_no} of {object_name} is not one JSON object")
        self.object_name = object_name
        self.line_no = line_no


class BuildError(JobError):
    """One or more models failed to build."""


class DataTestError(JobError):
    """One or more data tests did not pass."""


class QualityGateError(JobError):
    """One or more quality gate checks failed."""
