"""Exceptions raised for expected job failures."""


class LinkloomError(Exception):
    """Base class for job failures that the user can fix."""


class OutputExistsError(LinkloomError, FileExistsError):
    """Raised when a job would overwrite completed output."""


class RejectedInputError(LinkloomError, ValueError):
    """Raised when required input is malformed or incomplete."""


class NotConvergedError(LinkloomError, RuntimeError):
    """Raised when an algorithm reaches its iteration limit before converging to the requested tolerance."""
