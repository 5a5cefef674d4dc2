"""Small synthetic input tables with a high proportion of edge cases.

The data is skewed so that one client has a third of the sessions and requests. It also includes nulls at every
nesting level, IDs that differ only in case or Unicode form, and timestamps exactly on rule boundaries.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.columns import DEVICE_FLAG_COLUMNS, RECENCY_COLUMN, SUM_COLUMNS
from lapsewatch.sources.inputs import INPUT_SCHEMAS
from lapsewatch.windows import MODES

SITE = "news.example.com"
KIOSK_CLIENT_ID = "1.1"
# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_CLIENT_IDS = [
    "",
    " 7.7",
    "7.7",
    "7.7\n",
    "Ab.1",
    "ab.1",
    "a-b",
    "é",
    "é",
    "x" * 450,
    "１",
    "\U0001f4f0",
]
CLIENT_IDS = [KIOSK_CLIENT_ID, *EDGE_CASE_CLIENT_IDS, *(f"{i}.5" for i in range(260))]
HOSTS = [SITE] * 8 + [
    "News.Example.com",
    SITE + " ",
    "",
    "bücher.example",
    "a/b=c%20",
    "7",
    None,
]
SCORES = [None, float("nan"), 0.0, 0.3, 0.4, 0.5, 0.6, 0.7, 0.9, 1.0]
INVALID_DATE_STRINGS = [
    None,
    "",
    "20240231",
    "2024-05-05",
    "2024050",
    "20240505\n",
    "２0240505",
    "00000101",
    "+2024055",
]
MICROSECOND = timedelta(microseconds=1)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write each table as a directory of three Parquet part files."""
    for table_name, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            write_table(
                output_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::3],
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseDataGenerator(seed)
    registry, models = generator.runs()
    return {
        "web_sessions": generator.sessions(),
        "raw_captures": generator.raw_captures(),
        "landed_extracts": generator.landed_extracts(),
        "training_features": [
            generator.features(c) | {"churned": float(generator.random() < 0.4)}
            for c in CLIENT_IDS
        ],
        "prediction_features": [
            generator.features(client_id)
            for client_id in generator.some(CLIENT_IDS, 0.9)
        ],
        "predictions": [
            generator.score(client_id) for client_id in generator.some(CLIENT_IDS, 0.8)
        ],
        "prediction_history": generator.history(),
        "score_batches": generator.score_batches(),
        "api_requests": generator.repeated(
            [generator.request(request_id) for request_id in range(1500)]
        ),
        "model_registry": registry,
        "saved_models": models,
        "config_writes": generator.settings(),
    }


def at(day: date, hour: int = 0) -> datetime:
    return datetime.combine(day, time(hour), UTC)


def june(day: int) -> date:
    return date(2024, 6, day)


class _EdgeCaseDataGenerator(random.Random):
    def some(self, values, fraction):
        return [value for value in values if self.random() < fraction]

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def repeated(self, rows):
        rows = rows + self.some(rows, 0.1) + [rows[0]] * 40
        self.shuffle(rows)
        return rows

    def around(self, timestamp):
        return timestamp + self.choice([-1, 0, 1]) * MICROSECOND

    def busy_client(self):
        return (
            KIOSK_CLIENT_ID
            if self.random() < 1 / 3
            else self.maybe(self.choice(CLIENT_IDS))
        )

    def day_text(self, day):
        if self.random() < 0.2:
            return self.choice(INVALID_DATE_STRINGS)
        return (day + timedelta(self.choice([0] * 12 + [-400, 1, 9]))).strftime(
            "%Y%m%d"
        )

    def sessions(self):
        boundaries = [
            date(2024, 3, 2),
            date(2024, 3, 3),
            date(2024, 5, 1),
            date(2024, 5, 2),
            june(30),
            date(2024, 7, 1),
        ]
        days = boundaries + [
            date(2024, 1, 1) + timedelta(offset)
            for offset in self.sample(range(182), 24)
        ]
        return self.repeated([self.session(self.choice(days)) for _ in range(6000)])

    def session(self, day):
        page_views = self.randint(0, 6)
        totals = {
            "visits": self.choice([1] * 12 + [0, 2, -1, None]),
            "bounces": self.choice([None, None, 0, 1]),
            "hits": self.maybe(page_views + self.choice([0, 0, 1, 7])),
            "time_on_site": self.choice([None, -30, 20, 300, 4000]),
            "page_views": self.maybe(page_views),
        }
        category = self.choice(
            ["desktop", "mobile", "tablet"] * 3
            + [None, "", "Mobile", "mobile ", "e-ink", "tv"]
        )
        pages = (
            self.maybe({"hostname": self.choice(HOSTS), "page_path": "/"})
            for _ in range(self.randint(0, 5))
        )
        hits = [
            self.maybe(
                {"hit_type": self.choice(["PAGE", "EVENT", "page", None]), "page": p}
            )
            for p in pages
        ]
        return {
            "visit_id": self.maybe(self.randint(1, 20), 0.2),
            "client_id": self.busy_client(),
            "session_date": self.day_text(day),
            "visit_start": self.maybe(at(day, 9)),
            "totals": self.maybe(totals),
            "device": self.maybe({"device_category": category}),
            "hits": self.maybe(hits),
            "shard_day": day,
            "exported_at": self.around(
                self.choice([at(day + timedelta(1), 6), at(june(15)), at(june(24), 12)])
            ),
        }

    def measures(self):
        device = self.choice([*DEVICE_FLAG_COLUMNS, *DEVICE_FLAG_COLUMNS, None])
        totals = {name: int(self.expovariate(0.3)) for name in SUM_COLUMNS}
        totals[self.choice(SUM_COLUMNS)] *= self.choice([1] * 12 + [-1, 400])
        return totals | {flag: int(flag == device) for flag in DEVICE_FLAG_COLUMNS}

    def features(self, client_id):
        return {"client_id": client_id} | {
            name: self.maybe(value) for name, value in self.measures().items()
        }

    def capture(self, client_id, mode, day, site):
        session_dates = [
            self.day_text(day - timedelta(self.randint(1, 9)))
            for _ in range(self.randint(0, 6))
        ]
        return {
            "client_id": client_id,
            "run_mode": mode,
            "day_of_data_capture": day,
            "website_url": site,
            RECENCY_COLUMN: (
                self.maybe(self.randint(-2, 40), 0.15) if mode == "training" else None
            ),
            "session_dates": self.maybe(session_dates),
        }

    def raw_captures(self):
        days = [date(2023, 12, day) for day in (17, 24, 31)]
        site_fractions = {
            SITE: 0.5,
            "News.Example.com": 0.2,
            "": 0.02,
            "bücher.example": 0.002,
        }
        return [
            self.features(client_id) | self.capture(client_id, mode, day, site)
            for mode, day, site in product(MODES, days, site_fractions)
            for client_id in self.some(CLIENT_IDS, site_fractions[site])
        ]

    def landed_extracts(self):
        days = [date(2023, 12, 31), date(2024, 1, 7)]
        sites = [SITE, "News.Example.com", "", "bücher.example", "a/b=c%20 "]
        arrival_times = [at(date(2024, 1, 8)), at(date(2024, 1, 8)) + MICROSECOND]
        rows = [
            self.measures()
            | self.capture(client_id, mode, day, site)
            | {"landed_at": landed_at}
            for mode, day, site, landed_at in product(MODES, days, sites, arrival_times)
            for client_id in self.some(CLIENT_IDS[:60], 0.4)
        ]
        return self.repeated(rows)

    def score(self, client_id):
        return {
            "client_id": client_id,
            "prediction": self.choice([self.random(), self.choice(SCORES)]),
        }

    def history(self):
        rows_per_day = {
            10: 200,
            11: 100,
            12: 201,
            14: 1,
            20: 250,
            22: 99,
            23: 220,
            24: 150,
            25: 120,
        }
        return [
            self.score(client_id) | {"prediction_date": june(day)}
            for day, num_rows in rows_per_day.items()
            for client_id in self.sample(CLIENT_IDS, num_rows)
        ]

    def score_batches(self):
        runs = [
            (23, at(june(23), 19)),
            (26, at(june(26), 12)),
            (26, at(june(27), 12)),
            (27, at(june(27), 12)),
        ]
        rows = [
            self.score(client_id)
            | {"prediction_date": june(day), "scored_at": scored_at}
            for day, scored_at in [*runs, (12, at(june(28)))]
            for client_id in self.some(CLIENT_IDS, 0.35)
        ]
        return self.repeated(rows)

    def request(self, request_id):
        routes = (
            ["getprediction"] * 3
            + ["getpredictions"] * 4
            + ["getpredictionsstatistics"] * 2
        )
        route = self.choice([*routes, "getmodelstatistics", "GetPrediction", ""])
        dates = [
            None,
            "",
            "2024-02-31",
            "2024-06-12\n",
            "24-06-12",
            "２024-06-12",
            "0000-1-1",
            "2024-6-012",
        ]
        valid_cursor = self.choice(CLIENT_IDS).encode().hex()
        cursors = [
            None,
            None,
            valid_cursor,
            valid_cursor,
            valid_cursor.upper(),
            valid_cursor[:2],
            "",
            "ff",
            "00",
            "c3",
            "abc",
            "zz",
            "3 1",
            "31\n",
        ]
        return {
            "request_id": request_id,
            "requested_at": self.around(
                at(june(self.randint(9, 26)), self.choice([0, 12, 23]))
            ),
            "authorized": self.choice([True] * 8 + [False, None]),
            "route": route,
            "client_id": self.maybe(
                self.busy_client(), 0.7 if route == "getpredictions" else 0
            ),
            "date_arg": (
                self.choice(dates)
                if self.random() < 0.2
                else f"2024-6-{self.choice([9, 10, 11, 12, 14, 20])}"
            ),
            "page_arg": self.choice(cursors),
        }

    def runs(self):
        registry, models = [], []
        # Each run's date and the timestamps at which it was marked valid. No model is valid before 18 June.
        for day, valid_times in [
            (june(9), [at(june(18), 12), at(june(27))]),
            (june(16), [at(june(20), 12) + MICROSECOND]),
            (june(23), [at(june(23), 3)]),
            (june(23), [at(june(23), 3)]),
            (june(30), []),
        ]:
            run = {
                "day_as_str": day.isoformat(),
                "unique_hash": f"{self.getrandbits(80):020x}",
            }
            zero_metrics = {"threshold": 0.0, "accuracy": 0.0, "loss": 0.0}
            metrics = {
                "threshold": self.choice([7.0, 11.5]),
                "accuracy": self.random(),
                "loss": self.random(),
            }
            registry += [
                run | zero_metrics | {"tstamp": at(day), "is_model_valid": False}
            ] * (day != june(16))
            registry += [
                run | metrics | {"tstamp": valid_at, "is_model_valid": True}
                for valid_at in valid_times
            ]
            models.append(run | self.parameters())
        return registry, models

    def parameters(self):
        return {
            "lambdas": self.sample([0.0, -0.2, 0.4, -1.1], 4),
            "fills": [self.uniform(0.5, 2) for _ in range(4)],
            "means": [self.uniform(0.3, 0.6) for _ in range(4)],
            "deviations": self.sample([0.0, 0.1, 0.15, 0.2], 4),
            "weights": [self.uniform(-0.8, 0.8) for _ in range(8)],
            "intercept": self.uniform(-1, 1),
        }

    def settings(self):
        training_key = "days_training_interval"
        prediction_key = "days_prediction_interval"
        writes = [
            ("churn", training_key, "30"),
            ("churn", training_key, "365"),
            ("churn", training_key, " 10"),
        ]
        writes += [
            ("churn", training_key, None),
            ("Churn", prediction_key, "5"),
            ("churn", prediction_key, "45"),
        ]
        return [
            {
                "component_name": component,
                "parameter_name": name,
                "parameter_value": value,
                "written_at": at(june(day)),
            }
            for day, (component, name, value) in enumerate(writes, 1)
        ]
