"""Non-retryable errors that require a change to the data or configuration."""


class LapsewatchError(Exception):
    """Base class for lapsewatch errors."""


class SetupError(LapsewatchError, ValueError):
    """An argument or a Spark setting is missing or invalid."""


class NoValidModelError(LapsewatchError):
    """The registry has no completed training run with a loadable model."""


class TrainingDataError(LapsewatchError):
    """The training data is unusable because one of the two classes is missing or the test set is empty."""


class ConvergenceError(LapsewatchError):
    """Model fitting reached the iteration limit without converging."""


class AlreadyWrittenError(LapsewatchError):
    """A write-once dataset has already been committed."""
