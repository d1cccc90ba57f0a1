"""Exceptions that jobs raise to their callers."""


class UsageError(ValueError):
    """A job received invalid arguments or configuration."""


class UnknownLayerError(UsageError):
    """The requested layer isn't defined for the job."""


class LostCheckpointError(UsageError):
    """A stream delivered a micro-batch older than the last one committed to its table."""

    def __init__(self, table: str):
        super().__init__(f"the stream's checkpoint is older than its table {table}")


class MissingInputError(FileNotFoundError):
    """A step's input files or table don't exist."""


class QualityGateError(ValueError):
    """The run was aborted because too many rows violated a quality rule."""

    def __init__(self, bad_rows: int, total_rows: int, threshold: float):
        super().__init__(
            f"quality gate stopped the run: {bad_rows:,} of {total_rows:,} rows "
            f"({bad_rows / total_rows:.2%}) are bad, above the threshold of {threshold:.2%}"
        )
        self.bad_rows = bad_rows
        self.total_rows = total_rows
        self.threshold = threshold
