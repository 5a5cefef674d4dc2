"""Expressions that select a client's device from its sessions and derive device flags and segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.columns import DEVICES, DEVICE_FLAG_COLUMNS

# Categories are ranked lexicographically: known devices get odd ranks, and all other values get even ranks.
_RANKS = 2 * len(DEVICES) + 1


def device_key(day: Column, category: Column) -> Column:
    """Return a numeric key that orders sessions by day, then device category; null if the category is null.

    Taking the maximum key selects a client's device deterministically. A numeric key allows a hash
    aggregation, whereas the maximum of (day, category) structs would require sorting every session.
    """
    rank = sum(
        (category >= device).cast("int") + (category > device).cast("int")
        for device in DEVICES
    )
    return F.unix_date(day).cast("long") * _RANKS + rank


def device_flags(key: Column) -> dict[str, Column]:
    """Decode a device key into ``is_desktop``, ``is_mobile`` and ``is_tablet``; all 0 for unknown or null devices."""
    rank = F.pmod(key, F.lit(_RANKS))
    return {
        flag: rank.eqNullSafe(2 * i + 1).cast("long")
        for i, flag in enumerate(DEVICE_FLAG_COLUMNS)
    }


def device_segment() -> Column:
    """Return the first device whose flag is 1, or ``other`` if none is set."""
    candidates = (
        F.when(F.col(flag) == 1, device)
        for flag, device in zip(DEVICE_FLAG_COLUMNS, DEVICES)
    )
    return F.coalesce(*candidates, F.lit("other"))
