"""Feature scaling.

The four count features go through Box-Cox, zero imputation, row-wise L2 normalization and
standardization. Session duration is transformed with ln(1 + x), and the device flags are unchanged.

Fitting takes two passes over the data, regardless of the number of groups. Transforming is a single
projection with no shuffle. The steps read the fitted parameters from the array columns ``lambdas``,
``fills``, ``means`` and ``deviations``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import COUNT_COLUMNS, FEATURE_COLUMNS
from lapsewatch.functions.literals import with_parameters
from lapsewatch.operators.boxcox import fit_lambdas, boxcox_sql
from lapsewatch.operators.joins import GroupValues

SCALER_PARAMETERS = ("lambdas", "fills", "means", "deviations")

# After L2 normalization, a standard deviation below this is floating-point error, so the column is constant.
MIN_STDDEV = 1e-13


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler. Each list has one value per count feature."""

    lambdas: list[float]
    fills: list[float]
    means: list[float]
    deviations: list[float]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Scale the output of :func:`get_valid_rows`. Each row is transformed independently."""
        return scale(with_parameters(rows, asdict(self)))


def has_valid_features() -> Column:
    """Return whether the row has no negative features, for which Box-Cox and the logarithm are undefined."""
    return F.least(*FEATURE_COLUMNS, F.lit(0)) == 0


def get_valid_rows(features: DataFrame) -> DataFrame:
    """Return the rows that can be scaled, with null features filled with 0."""
    return features.where(has_valid_features()).fillna(0, list(FEATURE_COLUMNS))


def get_rejected_rows(features: DataFrame) -> DataFrame:
    """Return the rows with negative features, adding a rejection ``reason`` column."""
    checks_sql = ", ".join(
        f"IF({name} < 0, '{name}', NULL)" for name in FEATURE_COLUMNS
    )
    return features.where(~has_valid_features()).selectExpr(
        "*", f"'negative ' || concat_ws(', ', {checks_sql}) AS reason"
    )


def _transform_counts(
    rows: DataFrame, build_sql: Callable[[str, int], str]
) -> DataFrame:
    """Replace each count column with the SQL that ``build_sql`` returns for its name and parameter index."""
    return rows.withColumns(
        {name: F.expr(build_sql(name, i)) for i, name in enumerate(COUNT_COLUMNS)}
    )


def take_logs(rows: DataFrame) -> DataFrame:
    """Apply ln(1 + x) to the counts, as input to Box-Cox, and to the duration. Needs no fitted parameters."""
    return rows.withColumns(
        {
            name: F.expr(f"log1p({name})")
            for name in (*COUNT_COLUMNS, "session_duration")
        }
    )


def boxcox_transform(rows: DataFrame) -> DataFrame:
    """Compute Box-Cox of count + 1 from the log-transformed counts. Only a zero count maps to 0."""
    return _transform_counts(rows, lambda log_x, i: boxcox_sql(log_x, f"lambdas[{i}]"))


def impute_zeros(rows: DataFrame) -> DataFrame:
    return _transform_counts(rows, lambda x, i: f"IF({x} = 0, fills[{i}], {x})")


def l2_normalize(rows: DataFrame) -> DataFrame:
    """Divide each row's four counts by their L2 norm, unless the norm is 0."""
    sum_of_squares = " + ".join(f"{name} * {name}" for name in COUNT_COLUMNS)
    with_norm = rows.withColumn("_length", F.expr(f"sqrt({sum_of_squares})"))
    return _transform_counts(
        with_norm, lambda x, _: f"IF(_length = 0, {x}, {x} / _length)"
    ).drop("_length")


def standardize(rows: DataFrame) -> DataFrame:
    return _transform_counts(
        rows,
        lambda x, i: f"IF(deviations[{i}] = 0, 0, ({x} - means[{i}]) / deviations[{i}])",
    )


Step = Callable[[DataFrame], DataFrame]
STEPS = (take_logs, boxcox_transform, impute_zeros, l2_normalize, standardize)


def scale(
    rows: DataFrame, start: Step = STEPS[0], through: Step = STEPS[-1]
) -> DataFrame:
    """Apply the steps to :func:`get_valid_rows` output with scaler parameter columns, then drop those columns."""
    for step in STEPS[STEPS.index(start) : STEPS.index(through) + 1]:
        rows = step(rows)
    return rows.drop(*SCALER_PARAMETERS)


def fit_scaler(rows: DataFrame, impute: bool = True) -> Scaler:
    """Fit a single scaler on the output of :func:`get_valid_rows`.

    Imputation treats a zero count as missing, so 0 bounces can rank above 1 bounce. ``impute=False`` keeps zeros.
    """
    boxcox_params = fit_lambdas(rows)
    return _build_scaler(
        rows,
        boxcox_params if impute else boxcox_params.withColumn("fill_value", F.lit(0.0)),
    )


def fit_scalers(rows: DataFrame, keys: Sequence[str]) -> GroupValues:
    """Fit one scaler per group on the output of :func:`get_valid_rows`."""
    boxcox_params = GroupValues.of(
        _aggregate_boxcox_params(fit_lambdas(rows, keys), keys), keys
    )
    return GroupValues.of(
        _aggregate_standardization_params(boxcox_params.attach(rows), keys).join(
            boxcox_params.frame, list(keys)
        ),
        keys,
    )


def describe_scaler(rows: DataFrame) -> DataFrame:
    """Fit a scaler and return each count feature's lambda, fill value, imputed row count, mean and stddev."""
    boxcox_params = GroupValues.of(fit_lambdas(rows), ["feature"]).frame
    feature_index = (
        F.array_position(F.lit(list(COUNT_COLUMNS)), F.col("feature")) - 1
    ).cast("int")
    return with_parameters(
        boxcox_params, asdict(_build_scaler(rows, boxcox_params))
    ).select(
        "feature",
        "boxcox_lambda",
        "fill_value",
        "imputed_rows",
        F.get("means", feature_index).alias("mean_value"),
        F.get("deviations", feature_index).alias("deviation"),
    )


def _build_scaler(rows: DataFrame, boxcox_params: DataFrame) -> Scaler:
    params = _aggregate_boxcox_params(boxcox_params, ()).first().asDict()
    return Scaler(
        **params,
        **_aggregate_standardization_params(with_parameters(rows, params), ())
        .first()
        .asDict(),
    )


def _agg_per_count(sql_template: str) -> Column:
    return F.expr(
        f"array({', '.join(sql_template.format(count=name) for name in COUNT_COLUMNS)})"
    )


def _aggregate_boxcox_params(
    boxcox_params: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return boxcox_params.groupBy(*keys).agg(
        _agg_per_count(
            "coalesce(max(IF(feature = '{count}', boxcox_lambda, NULL)), 1)"
        ).alias("lambdas"),
        _agg_per_count(
            "coalesce(max(IF(feature = '{count}', fill_value, NULL)), 0)"
        ).alias("fills"),
    )


def _aggregate_standardization_params(
    rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    stddev_sql = f"IF(stddev_samp({{count}}) > {MIN_STDDEV}, stddev_samp({{count}}), 0)"
    return (
        scale(rows, through=l2_normalize)
        .groupBy(*keys)
        .agg(
            _agg_per_count("coalesce(avg({count}), 0)").alias("means"),
            _agg_per_count(stddev_sql).alias("deviations"),
        )
    )
