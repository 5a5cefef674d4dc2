"""Versioned Parquet tables with atomic overwrite, append and upsert.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the table.
Each write therefore goes to a new ``version=N`` folder and becomes visible only once a commit file in
``_finished`` lists it as active. Readers open only the latest commit file and the folders they request. They never
see a partial write, and a failed write needs no cleanup. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.errors import AlreadyWrittenError
from lapsewatch.operators import keyed
from lapsewatch.session import create_local_dataframe, open_files
from lapsewatch.sources.files import Folder
from lapsewatch.sources.schemas import LONG, build_schema

VERSION = "version"
_FINISHED = "_finished"

# Write modes: overwrite the whole table, overwrite only the affected partitions, or append.
_REPLACE = "replace"
_PATCH = "patch"
_APPEND = "append"

# Up to this many explicitly listed partitions are written in one pass each, avoiding a shuffle and a sort.
_FEW_PARTITIONS_THRESHOLD = 2

# Maximum number of partitions a task writes concurrently. More would produce tiny row groups in each file.
MAX_OPEN_FILES = 32

# Compact once the number of incremental writes exceeds this threshold.
COMPACT_AFTER = 24


@dataclass(frozen=True)
class _TableSnapshot:
    """Table state after ``number`` commits. ``live`` maps each partition ("" if unpartitioned) to its versions."""

    number: int = 0
    version: int = 0
    live: dict[str, list[int]] = field(default_factory=dict)
    labels: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table with an explicit schema.

    ``key`` is the primary key. Appended rows are deduplicated on read, keeping the row with the highest ``newest_by``
    values and breaking ties by latest write. ``partition_by`` is the partition column, which must not contain nulls.
    ``sort_by`` sorts each file, so that a point lookup reads a single page of it.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str] = ()
    partition_by: str | None = None
    sort_by: str | None = None
    newest_by: Sequence[str] = ()
    file_format: str = "parquet"
    rebalance: bool = True

    def without_rebalance(self) -> Table:
        """Return this table with rebalancing on write disabled, for data already evenly distributed by a shuffle."""
        return replace(self, rebalance=False)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._state().number > 0

    def labels(self) -> dict[str, str]:
        """Return the current snapshot's write labels, oldest first, each mapped to its latest idempotency token."""
        return self._state().labels

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are not listed."""
        active_versions = self._state().live
        if partitions is not None:
            active_versions = {
                value: active_versions[value]
                for value in map(str, partitions)
                if value in active_versions
            }
        versions_to_merge = {
            value: versions
            for value, versions in active_versions.items()
            if self.key and len(versions) > 1
        }
        df = self._scan(
            {
                value: versions
                for value, versions in active_versions.items()
                if value not in versions_to_merge
            }
        )
        if versions_to_merge:
            df = df.union(
                keyed.get_latest_per_key(
                    self._scan(versions_to_merge), self.key, [*self.newest_by, VERSION]
                )
            )
        return df.drop(VERSION)

    def create(self, df: DataFrame) -> None:
        """Create a write-once dataset. Earlier uncommitted attempts are ignored."""
        self.require_unwritten()
        self.replace(df)

    def require_unwritten(self) -> None:
        if self.exists():
            raise AlreadyWrittenError(
                f"{self.folder.path} is finished and will not be overwritten"
            )

    def replace(
        self, df: DataFrame, label: str = "", partitions: Sequence = ()
    ) -> None:
        """Overwrite the whole table with ``df``.

        If ``df`` spans few ``partitions``, listing them avoids a shuffle and a sort. As in every write that lists
        few partitions, ``df`` is then recomputed for each of them and must be deterministic.
        """
        self._write(df, _REPLACE, label, partitions=partitions)

    def clear(self) -> None:
        self._write(None, _REPLACE)

    def append(
        self, df: DataFrame, label: str = "", idempotency_token: str = ""
    ) -> None:
        """Append ``df`` (at most one row per key), unless the last write with this ``label`` used the same token."""
        if not label or self.labels().get(label) != idempotency_token:
            self._write(df, _APPEND, label, idempotency_token)

    def add_changes(self, df: DataFrame) -> None:
        """Upsert a small batch (one row per key) using merge-on-read, compacting partitions periodically."""
        self.append(df)
        self.compact(
            value
            for value, num_versions in self.pieces().items()
            if num_versions > COMPACT_AFTER
        )

    def replace_partitions(self, df: DataFrame, partitions: Sequence) -> None:
        """Overwrite ``partitions`` with ``df``, clearing any that receive no rows. Write labels are preserved."""
        if partitions:
            self._write(df, _PATCH, partitions=partitions)

    def upsert(
        self,
        df: DataFrame,
        newest_by: Sequence[str] = (),
        partitions: Sequence | None = None,
    ) -> None:
        """Insert or update rows by key, rewriting only the affected partitions.

        Without ``newest_by``, ``df`` must have one row per key and always overrides existing rows. With it, the
        existing or incoming row with the highest values in those columns is kept, regardless of arrival order.
        Passing the complete list of ``partitions`` in ``df`` avoids an extra pass over the data.
        """
        df = self._conform(df)
        if not self._state().live:
            self._write(
                keyed.get_latest_per_key(df, self.key, newest_by) if newest_by else df,
                _REPLACE,
            )
        elif not self.partition_by:
            self.replace(keyed.upsert(self.read(), df, self.key, newest_by))
        else:
            partitions = self.partitions_of(df) if partitions is None else partitions
            merged_df = keyed.upsert(self.read(partitions), df, self.key, newest_by)
            self.replace_partitions(merged_df, partitions)

    def upsert_spread(self, df: DataFrame, partitions: Sequence) -> None:
        """:meth:`upsert` data already evenly distributed by a shuffle (one row per key) into its ``partitions``.

        For up to ``MAX_OPEN_FILES`` partitions, each task writes one file per partition with no extra shuffle or sort.
        """
        if 0 < len(partitions) <= MAX_OPEN_FILES:
            with open_files(df.sparkSession, len(partitions)):
                self.without_rebalance().upsert(df, partitions=partitions)
        else:
            self.upsert(df, partitions=partitions)

    def compact(self, partitions: Iterable) -> None:
        """Rewrite partitions fragmented by repeated appends into a single version."""
        existing_partitions = sorted(
            self._state().live.keys() & set(map(str, partitions))
        )
        if existing_partitions:
            self.replace_partitions(self.read(existing_partitions), existing_partitions)

    def pieces(self) -> dict[str, int]:
        """Return the number of active version folders for each partition."""
        return {value: len(versions) for value, versions in self._state().live.items()}

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def superseded(self) -> list[str]:
        """Return obsolete folders, which can be deleted once no reader is using them."""
        snapshot = self._state()
        names = self.folder.names(self._name("*", "*"))
        older_paths = {
            (self.folder / name).path
            for name in names
            if int(_parse_partition_value(name.split("/")[0])) < snapshot.version
        }
        return sorted(older_paths - set(self._paths(snapshot.live)))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self.schema)
        )

    def _scan(self, partition_versions: dict[str, list[int]]) -> DataFrame:
        schema = build_schema(self.schema, version=LONG)
        if not partition_versions:
            return create_local_dataframe(self.folder.spark, [], schema)
        reader = self.folder.spark.read.format(self.file_format).schema(schema)
        return (
            reader.option("basePath", self.folder.path)
            .load(self._paths(partition_versions))
            .selectExpr(*schema.names)
        )

    def _write(
        self,
        df: DataFrame | None,
        mode: str,
        label: str = "",
        idempotency_token: str = "",
        partitions: Sequence = (),
    ) -> None:
        snapshot = self._state()
        version = next(
            candidate
            for candidate in count(snapshot.version + 1)
            if not self.folder.has(f"{VERSION}={candidate}")
        )
        written_partitions = (
            []
            if df is None
            else self._save(df, self.folder / f"{VERSION}={version}", partitions)
        )
        base_snapshot = _TableSnapshot() if mode == _REPLACE else snapshot
        replaced_partitions = (
            {*written_partitions, *map(str, partitions)} if mode == _PATCH else ()
        )
        active_versions = {
            value: versions
            for value, versions in base_snapshot.live.items()
            if value not in replaced_partitions
        }
        active_versions |= {
            value: [*active_versions.get(value, ()), version]
            for value in written_partitions
        }
        self._finish(
            _TableSnapshot(
                snapshot.number + 1,
                version,
                active_versions,
                base_snapshot.labels | {label: idempotency_token},
            )
        )

    def _save(self, df: DataFrame, target: Folder, partitions: Sequence) -> list[str]:
        """Write the data files and return the partitions written."""
        df = self._conform(df)
        partition_columns = [self.partition_by] if self.partition_by else []
        for index, split_df in enumerate(
            self._split(df, partitions) if partition_columns else [df]
        ):
            if self.sort_by:
                split_df = split_df.sortWithinPartitions(
                    *partition_columns, self.sort_by
                )
            split_df.write.format(self.file_format).partitionBy(partition_columns).save(
                target.path, mode="append" if index else "error"
            )
        return (
            list(map(_parse_partition_value, target.names(f"{self.partition_by}=*")))
            if partition_columns
            else [""]
        )

    def _split(self, df: DataFrame, partitions: Sequence) -> Iterator[DataFrame]:
        """Yield one DataFrame per listed partition, if there are few enough, then one with the remaining rows.

        Each task sorts full rows by the partition column before writing, which spills to disk when it scans a large
        file. To avoid this, either make the column a literal or shuffle to bound each task's input size.
        """
        partition_column = F.col(self.partition_by)
        for value in partitions if len(partitions) <= _FEW_PARTITIONS_THRESHOLD else ():
            literal = F.lit(value).try_cast(self.schema[self.partition_by].dataType)
            yield df.where(partition_column.eqNullSafe(literal)).withColumn(
                self.partition_by, literal
            )
            df = df.where(~partition_column.eqNullSafe(literal))
        # Rebalancing coalesces each partition into few files and splits skewed partitions across tasks.
        yield df.hint("rebalance", partition_column) if self.rebalance else df

    def _finish(self, snapshot: _TableSnapshot) -> None:
        (self.folder / _FINISHED).write_json(
            f"{snapshot.number}.json", asdict(snapshot)
        )

    def _state(self) -> _TableSnapshot:
        """Load the latest snapshot. Commit numbers are contiguous, so exponential search avoids a directory listing."""
        commit_log = self.folder / _FINISHED
        upper_bound = next(
            2**power for power in count() if not commit_log.has(f"{2**power}.json")
        )
        next_commit = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not commit_log.has(f"{n}.json"),
        )
        return (
            _TableSnapshot(**commit_log.read_json(f"{next_commit - 1}.json"))
            if next_commit > 1
            else _TableSnapshot()
        )

    def _name(self, version: int | str, partition_value: str) -> str:
        return f"{VERSION}={version}" + (
            f"/{self.partition_by}={partition_value}" if self.partition_by else ""
        )

    def _paths(self, partition_versions: dict[str, list[int]]) -> list[str]:
        return [
            (self.folder / self._name(version, value)).path
            for value, versions in partition_versions.items()
            for version in versions
        ]


def find_tables(parent: Folder, pattern: str) -> Iterator[Table]:
    """Yield committed tables whose folders match a glob, for maintenance. Infers partitioning but not schemas."""
    for commit_log_path in parent.names(f"{pattern}/{_FINISHED}"):
        folder = parent / commit_log_path.removesuffix(_FINISHED)
        partition_columns = (
            name.split("/")[1].partition("=")[0]
            for name in folder.names(f"{VERSION}=*/*=*")
        )
        yield Table(folder, StructType(), partition_by=next(partition_columns, None))


def _parse_partition_value(folder_name: str) -> str:
    return folder_name.partition("=")[2]
