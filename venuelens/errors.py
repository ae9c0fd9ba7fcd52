"""Exceptions raised explicitly by jobs, as opposed to those raised by Spark."""


class JobError(Exception):
    """Base class for errors that abort a job with a user-facing message."""


class MissingInputError(JobError):
    """A required table, export folder, column or saved model does not exist."""


class EmptyInputError(JobError):
    """The input exists but has no usable rows."""


class OversizedModelError(JobError):
    """The input's categorical values exceed the model's memory limit."""


class ConvergenceError(JobError):
    """A solver failed to converge."""


class SetupError(JobError):
    """The job cannot run safely with the current session or job configuration."""
