"""Maximum-likelihood estimation of Box-Cox lambdas (Box and Cox, 1964) over full tables.

The input is scanned once to build a histogram of each count column. Non-negative integers that sum to S have at
most sqrt(2 S) + 1 distinct values, so the grid search runs on a tiny fraction of the data.

With u = ln x - mean(ln x), the likelihood is maximized where (exp(lambda u) - 1) / lambda has minimum
variance. This form is used because it is numerically stable for large x and large negative lambdas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import COUNT_COLUMNS
from lapsewatch.operators.joins import GroupValues
from lapsewatch.session import checkpoint

# The lambda grid runs from -5 to 5 in steps of 0.01. Refinement divides the step size by 1000.
LAMBDA_LIMIT = 5
STEPS_PER_UNIT = 100
REFINED_STEPS = 1000


def boxcox_sql(log_x: str, power: str) -> str:
    """Build SQL for (x ** power - 1) / power, or ln x at power 0. Both arguments are SQL expressions."""
    return f"IF({power} = 0, {log_x}, expm1({power} * {log_x}) / {power})"


def fit_lambdas(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Grid-search the maximum-likelihood lambda of count + 1 for each group and ``feature``.

    Ties resolve to the smaller lambda. A constant column gets lambda 1 and a null ``log_likelihood``.
    ``fill_value`` is the mean transformed value of the non-zero counts, and ``imputed_rows`` is the number
    of zero counts to impute with it.
    """
    return _select_best_lambda(
        count_histogram(df, group_keys), group_keys, _lambda_grid()
    )


def refine_lambdas(df: DataFrame) -> DataFrame:
    """Estimate lambdas as in :func:`fit_lambdas`, refined to five decimal places.

    The log-likelihood is concave in lambda, so its maximum lies within one step of the best grid value.
    """
    histogram = checkpoint(count_histogram(df, ()))
    coarse = _select_best_lambda(histogram, (), _lambda_grid()).select(
        "feature", F.col("boxcox_lambda").alias("coarse")
    )
    fine_grid = F.transform(
        F.sequence(F.lit(-REFINED_STEPS), F.lit(REFINED_STEPS)),
        lambda step: F.col("coarse") + step / (STEPS_PER_UNIT * REFINED_STEPS),
    )
    candidates = F.filter(fine_grid, lambda candidate: F.abs(candidate) <= LAMBDA_LIMIT)
    return _select_best_lambda(
        GroupValues.of(coarse, ["feature"]).attach(histogram), (), candidates
    )


def _lambda_grid() -> Column:
    max_step = LAMBDA_LIMIT * STEPS_PER_UNIT
    return F.transform(
        F.sequence(F.lit(-max_step), F.lit(max_step)),
        lambda step: step / STEPS_PER_UNIT,
    )


def count_histogram(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` per group and count column, with the mean of ln(value + 1)."""
    unpivoted = df.unpivot(list(group_keys), list(COUNT_COLUMNS), "feature", "value")
    feature_window = Window.partitionBy(*group_keys, "feature")
    return (
        unpivoted.groupBy(*group_keys, "feature", "value")
        .agg(F.count("*").alias("n"), F.log1p("value").alias("log_x"))
        .withColumns(
            {
                "mean_log": F.expr("sum(n * log_x)").over(feature_window)
                / F.sum("n").over(feature_window),
                "is_constant": F.count("*").over(feature_window) == 1,
            }
        )
        # Spark would coalesce so few rows into one partition, but each is later exploded over a thousand lambdas.
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism,
            *group_keys,
            "feature",
            "value",
        )
    )


def _select_best_lambda(
    histogram: DataFrame, group_keys: Sequence[str], candidates: Column
) -> DataFrame:
    lambdas = F.when(F.col("is_constant"), F.array(F.lit(1.0))).otherwise(candidates)
    transformed = histogram.withColumn("boxcox_lambda", F.explode(lambdas)).selectExpr(
        "*",
        f"{boxcox_sql('log_x', 'boxcox_lambda')} AS y",
        f"{boxcox_sql('(log_x - mean_log)', 'boxcox_lambda')} AS centred",
    )
    moments = transformed.groupBy(*group_keys, "feature", "boxcox_lambda").agg(
        F.expr(
            "sum(n * centred * centred) / sum(n) - power(sum(n * centred) / sum(n), 2) AS variance"
        ),
        F.expr("sum(n) AS row_count"),
        F.expr("sum(IF(value = 0, n, 0)) AS imputed_rows"),
        F.expr("sum(n * y) AS y_total"),
        F.expr("sum(n * log_x) AS log_total"),
        F.expr("count(*) > 1 AS varies"),
    )
    fields = F.struct(
        "boxcox_lambda",
        "variance",
        "row_count",
        "imputed_rows",
        "y_total",
        "log_total",
        "varies",
    )
    best = moments.groupBy(*group_keys, "feature").agg(
        F.min_by(fields, F.struct("variance", "boxcox_lambda")).alias("best")
    )
    return best.select(*group_keys, "feature", "best.*").selectExpr(
        *group_keys,
        "feature",
        "row_count",
        "boxcox_lambda",
        "IF(varies, -log_total - row_count / 2 * ln(variance), NULL) AS log_likelihood",
        "coalesce(try_divide(y_total, row_count - imputed_rows), 0) AS fill_value",
        "imputed_rows",
    )
