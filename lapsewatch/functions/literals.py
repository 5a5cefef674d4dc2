"""Helpers that convert Python values to literal columns."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dictionaries, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    return typed_literal(list(values), f"array<{element_type}>")


def double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def with_parameters(
    df: DataFrame, parameters: Mapping[str, float | Sequence[float]]
) -> DataFrame:
    """Add a literal column to ``df`` for each fitted scalar or array parameter.

    Expressions read their parameters from columns, so the same expression works for a single model, where
    Catalyst applies constant folding, and for per-group models joined to the data.
    """
    return df.withColumns(
        {
            name: (
                array_literal(value)
                if isinstance(value, Sequence)
                else double_literal(value)
            )
            for name, value in parameters.items()
        }
    )
