"""Date windows that select the sessions used by training and prediction runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError

TRAINING = "training"
PREDICTION = "prediction"
MODES = (TRAINING, PREDICTION)

# Allowed values and default for the window length setting, in days.
WINDOW_LENGTHS = (5, 10, 30, 60, 90, 120, 180, 270, 365)
DEFAULT_WINDOW_DAYS = 60

# Scheduled hour (UTC) of the daily prediction run.
PREDICTION_HOUR = 12

# Placeholder hostname for captures that cover every site in the account.
ALL_SITES = "(all)"


def get_prediction_due_time(day: date) -> datetime:
    return datetime.combine(day, time(PREDICTION_HOUR), UTC)


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise SetupError(
                f"a window cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, num_days: int) -> DayWindow:
        return cls(end_date - timedelta(num_days - 1), end_date)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def shifted(self, offset_days: int) -> DayWindow:
        return DayWindow(
            self.first + timedelta(offset_days), self.last + timedelta(offset_days)
        )

    def holds(self, date_column: str) -> Column:
        """Return a range predicate on date literals, which allows partition pruning and row group skipping."""
        return F.col(date_column).between(self.first, self.last)


@dataclass(frozen=True)
class Capture:
    """Defines a snapshot of one site's sessions as of ``day``, or of all sites combined if ``site=None``.

    The prediction window ends the day before ``day``. The training window ends the day before the prediction
    window starts, so the two are contiguous and never overlap.
    """

    day: date
    site: str | None
    training_days: int = DEFAULT_WINDOW_DAYS
    prediction_days: int = DEFAULT_WINDOW_DAYS

    def __post_init__(self) -> None:
        if min(self.training_days, self.prediction_days) < 1:
            raise SetupError("a window must be at least one day long")

    @property
    def website_url(self) -> str:
        return ALL_SITES if self.site is None else self.site

    def window(self, mode: str) -> DayWindow:
        if mode == PREDICTION:
            return DayWindow.ending(self.day - timedelta(1), self.prediction_days)
        if mode == TRAINING:
            return DayWindow.ending(
                self.day - timedelta(self.prediction_days + 1), self.training_days
            )
        raise SetupError(f"mode must be one of {MODES}, not {mode!r}")
