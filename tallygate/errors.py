"""Exceptions raised by this library."""


class TallygateError(Exception):
    """Base class for all tallygate exceptions."""


class ConfigError(TallygateError):
    """The session configuration or an argument is invalid for the job."""


class InputError(TallygateError):
    """An input is missing, unreadable or lacks a required column."""


class EmptyInputError(InputError):
    """An input was read but contains no data rows."""


class StorageError(TallygateError):
    """An output directory is not in a state that a job can safely continue from."""
