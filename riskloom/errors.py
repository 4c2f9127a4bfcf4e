"""Application-level exceptions, as distinct from Spark or cluster failures."""


class RiskloomError(ValueError):
    """Base class for all riskloom errors."""


class InputError(RiskloomError):
    """Raised when a table, path or setting is invalid."""


class ArtifactError(RiskloomError):
    """Raised when a saved model, policy or profile is missing, malformed or inconsistent."""


class CheckFailed(RiskloomError):
    """Raised when a job's input or output fails a validation check."""
