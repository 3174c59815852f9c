"""Exceptions for user-actionable job failures."""


class MissingInputError(FileNotFoundError):
    """A table, export or saved model was not found at the configured path."""


class UnusableDataError(ValueError):
    """The input exists but is unsuitable for the job, such as training data with only one class."""
