"""Exceptions for errors that the user can fix."""


class InputError(Exception):
    """Raised when a job cannot start because an input or option is missing, incomplete or invalid."""
