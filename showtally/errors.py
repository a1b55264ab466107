"""Custom exceptions raised by the library."""


class RejectedInputError(ValueError):
    """The input contains invalid files, lines or rows that the run is configured not to skip."""


class NotConvergedError(RuntimeError):
    """An iterative fit reached its iteration limit before converging to the requested tolerance."""
