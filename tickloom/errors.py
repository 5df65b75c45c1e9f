"""Exceptions caused by invalid input rather than bugs, which jobs report as one-line messages."""


class InputError(Exception):
    """Raised when a job cannot run with the given input."""


class SchemaError(InputError):
    """Raised when required input columns are missing or have the wrong type."""


class NoTrainingRowsError(InputError):
    """Raised when there are no labelled rows to train a model on."""


class NoProductionModelError(InputError):
    """Raised when a model has no version in the Production stage."""
