"""The churn model: unpenalized logistic regression on the eight scaled features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN, MODEL_INPUT_COLUMNS
from lapsewatch.errors import ConvergenceError, TrainingDataError
from lapsewatch.functions.literals import array_literal, with_parameters
from lapsewatch.operators import newton
from lapsewatch.operators.newton import LOG_ODDS_SQL
from lapsewatch.operators.scaling import SCALER_PARAMETERS, Scaler, scale


@dataclass(frozen=True)
class Coefficients:
    """One weight per model input, and the intercept."""

    weights: list[float]
    intercept: float

    def predict(self, scaled: DataFrame) -> DataFrame:
        return predict(with_parameters(scaled, asdict(self)))


@dataclass(frozen=True)
class ChurnModel:
    """Coefficients together with the scaler whose output they were fitted on."""

    scaler: Scaler
    coefficients: Coefficients

    @classmethod
    def from_parameters(cls, values: Mapping) -> ChurnModel:
        scaler = Scaler(*(values[name] for name in SCALER_PARAMETERS))
        return cls(scaler, Coefficients(values["weights"], values["intercept"]))

    def parameters(self) -> dict:
        return asdict(self.scaler) | asdict(self.coefficients)

    def score(self, usable: DataFrame) -> DataFrame:
        """Scale usable feature rows and add their ``prediction``."""
        return score(with_parameters(usable, self.parameters()))


def predict(scaled: DataFrame) -> DataFrame:
    """Add the churn probability as ``prediction`` to scaled rows that carry ``weights`` and ``intercept``."""
    return scaled.withColumn(
        "prediction", F.expr(f"1 / (1 + exp(-({LOG_ODDS_SQL})))")
    ).drop("weights", "intercept")


def score(usable: DataFrame) -> DataFrame:
    """Scale and predict usable feature rows that each carry all parameters of their own model."""
    return predict(scale(usable))


def with_feature_vector(scaled: DataFrame) -> DataFrame:
    """Add the model inputs as the MLlib vector ``features``."""
    return VectorAssembler(
        inputCols=list(MODEL_INPUT_COLUMNS), outputCol="features"
    ).transform(scaled)


def fit_logistic(
    scaled: DataFrame,
    label: str = LABEL_COLUMN,
    slack: float = newton.DEFAULT_TOLERANCE,
) -> Coefficients:
    """Fit the model to convergence on all of ``scaled``, which is read once per pass."""
    for coefficients, is_optimal in islice(
        iter_training_passes(scaled, label, slack), newton.MAX_PASSES
    ):
        if is_optimal:
            return coefficients
    raise ConvergenceError(
        f"the model has not converged after {newton.MAX_PASSES} passes"
    )


def iter_training_passes(
    scaled: DataFrame, label: str, slack: float
) -> Iterator[tuple[Coefficients, bool]]:
    """Without end: the coefficients that each further pass over the rows tries, and whether they are optimal."""
    rows = scaled.selectExpr(*newton.training_columns(label))

    def measured(trial: dict) -> dict:
        # As a generator's input the point is not folded into the generated code, which so serves every pass.
        point = {name: trial[name] for name in newton.ZERO_COEFFICIENTS}
        listed = array_literal(
            [point], "struct<weights: array<double>, intercept: double>"
        )
        return (
            trial
            | newton.measure(rows.select("*", F.inline(listed)), (), label)
            .collect()[0]
            .asDict()
        )

    trial = measured(newton.INITIAL_TRIAL)
    if not trial["row_count"]:
        raise TrainingDataError(
            f"training needs rows with {label} 0 and with {label} 1, but there are none"
        )
    if trial["label_share"] in (0, 1):
        missing = 1 - int(trial["label_share"])
        raise TrainingDataError(
            f"training needs both labels, but no train row has {label} {missing}"
        )
    while True:
        trial = measured(newton.next_trial(trial))
        yield Coefficients(trial["weights"], trial["intercept"]), newton.has_converged(
            trial, slack
        )
