"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job cannot continue with the given input."""


class MissingInputError(JobError, FileNotFoundError):
    """An input is absent, or an earlier job did not finish writing it."""


class UnusableInputError(JobError, ValueError):
    """An input exists but lacks required columns or rows."""
