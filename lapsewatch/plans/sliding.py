"""Per-client totals over a sliding window, updated incrementally one day at a time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import SUM_COLUMNS
from lapsewatch.errors import SetupError
from lapsewatch.operators.sessions import (
    aggregate_client_totals,
    filter_eligible_sessions,
    is_returning,
    with_session_measures,
)
from lapsewatch.sources.files import Folder
from lapsewatch.sources.schemas import CLIENT_SCHEMA, LONG, TEXT, each, build_schema
from lapsewatch.sources.tables import Table
from lapsewatch.windows import DayWindow

WINDOW_TOTALS_SCHEMA = build_schema(
    CLIENT_SCHEMA, build_schema(change_kind=TEXT), each(SUM_COLUMNS, LONG)
)


class SlidingWindowTotals:
    """Stored totals for all of a site's clients, including non-returning ones, labelled with their window."""

    def __init__(self, folder: Folder, site: str | None) -> None:
        self.table = Table(folder, WINDOW_TOTALS_SCHEMA, ["client_id"])
        self.site = site

    def rebuild(self, sessions: DataFrame, window: DayWindow) -> None:
        totals = aggregate_client_totals(
            filter_eligible_sessions(sessions, self.site, window)
        )
        self.table.replace(
            totals.withColumn("change_kind", F.lit(None)), _label(window)
        )

    def move_to(
        self,
        sessions: DataFrame,
        window: DayWindow,
        last_updated: datetime | None = None,
    ) -> None:
        """Advance the totals by one day to ``window``, reading two days of the log. No-op if already at ``window``.

        If late-arriving rows were added for earlier days, pass the time the totals were stored as
        ``last_updated``. Those rows are then included, so the totals still match a full rebuild.
        """
        stored_labels = list(self.table.labels())
        previous_window = window.shifted(-1)
        if stored_labels == [_label(window)]:
            return
        if stored_labels != [_label(previous_window)]:
            raise SetupError(
                f"totals for {stored_labels or 'no window'} cannot be moved to {_label(window)}"
            )

        is_late = F.col("exported_at") > last_updated if last_updated else F.lit(False)
        is_added = (F.col("shard_day") == window.last) | (
            window.holds("shard_day") & is_late
        )
        is_expired = (F.col("shard_day") == previous_window.first) & ~is_late
        delta_sessions = with_session_measures(
            filter_eligible_sessions(sessions, self.site).where(is_added | is_expired)
        )
        sign = F.when(is_added, 1).otherwise(-1)
        deltas = delta_sessions.select(
            "client_id", *((sign * F.col(name)).alias(name) for name in SUM_COLUMNS)
        )
        previous_totals = self.table.read().selectExpr(
            "client_id",
            *SUM_COLUMNS,
            *(f"{name} AS old_{name}" for name in SUM_COLUMNS),
        )
        merged_totals = (
            previous_totals.unionByName(deltas, allowMissingColumns=True)
            .groupBy("client_id")
            .agg(
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in previous_totals.columns[1:]
                )
            )
        )
        was_returning = is_returning("old_sessions")
        is_now_returning = is_returning()
        has_changed = F.expr(
            " OR ".join(f"{name} != old_{name}" for name in SUM_COLUMNS)
        )
        change_kind = (
            F.when(is_now_returning & ~was_returning, "entered")
            .when(was_returning & ~is_now_returning, "left")
            .when(is_now_returning & has_changed, "updated")
        )
        # Keep a client whose last session just expired for this update only, so it can be reported as "left".
        updated_totals = merged_totals.withColumn("change_kind", change_kind).where(
            "sessions > 0 OR change_kind IS NOT NULL"
        )
        self.table.replace(updated_totals, _label(window))

    def changes(self) -> DataFrame:
        """Return the new totals of returning clients marked ``entered``, ``left`` or ``updated`` by the last update."""
        return self.table.read().where("change_kind IS NOT NULL")


def _label(window: DayWindow) -> str:
    return f"{window.first}_{window.last}"
