"""Default site and dates for the predefined queries."""

from dataclasses import replace
from datetime import date, timedelta

from lapsewatch.windows import PREDICTION, Capture

SITE = "news.example.com"
CAPTURE = Capture(date(2024, 7, 1), SITE)

PREDICTION_WINDOW = CAPTURE.window(PREDICTION)

# The last day with complete session data at capture time.
LAST_FULL_DAY = PREDICTION_WINDOW.last

# The last day for which scores have been published.
LAST_PUBLISHED_DAY = date(2024, 6, 23)

# The nine weekly training runs before the capture, on the Sundays from 5 May to 30 June.
WEEKLY_CAPTURES = [
    replace(CAPTURE, day=date(2024, 5, 5) + timedelta(weeks=week)) for week in range(9)
]
