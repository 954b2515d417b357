"""Exceptions that abort a job before it writes a result."""


class JobError(RuntimeError):
    """Base class for job input errors that an operator can fix."""


class MissingSourceError(JobError):
    """An input table or the output of an upstream stage does not exist."""


class MissingModelError(JobError):
    """The model registry is missing a run or the trees required for scoring."""


class MissingClassError(JobError):
    """The training data has no fraudulent sales or no legitimate sales."""
