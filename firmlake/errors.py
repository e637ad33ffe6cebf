"""Exceptions that abort a job instead of letting it report an incomplete result."""


class JobStopped(Exception):
    """A job was aborted. Its target is unchanged unless the error states otherwise."""


class MissingInputError(JobStopped):
    """Required input files are missing or corrupt."""


class ConstraintViolationError(JobStopped):
    """Rows violate a strictly enforced constraint."""


class IncompleteLoadError(JobStopped):
    """A table's row count does not match the number of input rows."""


class ConvergenceError(JobStopped):
    """An algorithm reached its iteration limit without converging."""


class IncompleteErasureError(JobStopped):
    """Rows were deleted from the table but may remain in files orphaned by a killed run."""
