"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType, StructType

from lapsewatch.session import checkpoint, ship_library, stored

# A table of per-group values is broadcast only if it is within both limits.
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20

# A key with fewer rows is never worth salting, however small the table is.
MIN_HOT_ROWS = 64

# Size in 64-bit words of the bitmap that :func:`bloom_semi_join` broadcasts, independent of the number of keys.
BITMAP_WORDS = 2**19


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of the keys that have more rows than an average shuffle partition of ``df``.

    There are fewer such keys than partitions, so the result size is bounded regardless of row count.
    """
    num_partitions = _shuffle_partitions(df)
    counts = df.select(F.xxhash64(*key).alias("hash")).rollup("hash").count()
    top_counts = dict(
        counts.orderBy(F.desc("count"), "hash").limit(num_partitions + 1).collect()
    )
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count > max(rows_per_partition, MIN_HOT_ROWS)
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str | Column],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of any size, salting hot keys across all shuffle partitions.

    Unless ``hot`` is given, :func:`find_hot_keys` runs eagerly. Other keys are joined normally. A hot key's
    lookup rows are replicated for every salt, so a row matches whichever salt it gets. The salt is a hash of
    ``salt_by``, which should distinguish rows with the same key and be deterministic across task retries.
    ``how`` is ``"left"``, ``"inner"``, ``"semi"`` or ``"anti"``.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(key), how)
    num_salts = _shuffle_partitions(df)
    is_hot = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType.simpleString()) for name in key)
    ).isin(*hot)
    salt = unique_column_name("_salt", df, lookup_df)
    salted_df = df.withColumn(
        salt, F.when(is_hot, F.pmod(F.hash(*salt_by), F.lit(num_salts))).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        salt,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*key, salt], how).drop(salt)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in ``keys_df``, plus possible false positives, without shuffling ``df``.

    Use before an exact join so that its shuffle scales with the smaller side. The join key types must match.
    """
    return _join_bitmap(df, keys_df, key, "semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` drops. None of their keys occurs in ``keys_df``."""
    return _join_bitmap(df, keys_df, key, "anti")


def _join_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(key)})"
    word = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit = f"shiftleft(1L, CAST({key_hash} & 63 AS INT))"
    bitmap = keys_df.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bit}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap), F.expr(f"_word = {word} AND _bits & {bit} != 0"), how
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class GroupValues:
    """Values computed once per group, such as thresholds or fitted parameters, to be joined back to rows.

    They are broadcast if their measured size is within the limits. Otherwise they are stored in the shared
    folder and attached with a salted join.
    """

    frame: DataFrame
    key: tuple[str, ...]
    collected: pa.Table | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> GroupValues:
        """Checkpoint ``df``, which has one row per ``key``, and collect it only if it is small enough to broadcast."""
        df = checkpoint(df)
        row_sizes = (
            df.selectExpr("octet_length(CAST(struct(*) AS STRING))")
            .limit(MAX_BROADCAST_ROWS + 1)
            .toArrow()
        )
        if (
            len(row_sizes) > MAX_BROADCAST_ROWS
            or sum(row_sizes.column(0).to_pylist()) > MAX_BROADCAST_BYTES
        ):
            return cls(df, tuple(key), None)
        collected = df.toArrow()
        return cls(
            df.sparkSession.createDataFrame(collected, df.schema), tuple(key), collected
        )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row of ``df`` to the values of its group."""
        if self.collected is not None:
            return df.join(F.broadcast(self.frame), list(self.key), how)
        # Exclude fractional columns from the salt: their last digit can change when a task is retried.
        salt_by = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, FractionalType)
        ]
        return salted_join(df, self.frame, self.key, salt_by, how)

    def select(self, *names: str) -> GroupValues:
        """Select the given value columns along with the key."""
        columns = [*self.key, *names]
        collected = None if self.collected is None else self.collected.select(columns)
        return GroupValues(self.frame.select(columns), self.key, collected)

    def where(self, flag: str) -> GroupValues:
        """Keep the groups whose boolean column ``flag`` is true."""
        collected = (
            None
            if self.collected is None
            else self.collected.filter(self.collected[flag])
        )
        return GroupValues(self.frame.where(flag), self.key, collected)

    def count(self) -> int:
        return self.frame.count() if self.collected is None else self.collected.num_rows

    def map_batches(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType
    ) -> GroupValues:
        """Apply ``func`` to each Arrow batch: on the driver if already collected, otherwise on the executors."""
        if self.collected is None or not self.collected.num_rows:
            ship_library(self.frame.sparkSession)
            mapped_df = self.frame.mapInArrow(
                lambda batches: map(func, batches), schema
            )
            # Unlike a checkpoint, this resets Spark's size estimate, which iterative joins would square each time.
            return GroupValues(stored(mapped_df), self.key, None)
        table = pa.Table.from_batches(
            map(func, self.collected.combine_chunks().to_batches())
        )
        return GroupValues(
            self.frame.sparkSession.createDataFrame(table, schema), self.key, table
        )
