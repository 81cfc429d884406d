"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures caused by the given data or paths."""


class MissingInputError(JobError):
    """A required input does not exist or is empty."""


class MissingColumnsError(JobError):
    """An input is missing required columns."""


class OccupiedOutputError(JobError):
    """An output path contains something other than a previous job output."""


class ValidationError(JobError):
    """Data or a model failed the validation required before use or publication."""


class ModelError(JobError):
    """A model is missing, incomplete or too large to send to the executors."""
