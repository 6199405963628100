"""Generate small input tables with edge-case rows. All values are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pickmetrics import schemas

SHEET_SCHEMA = schemas.build_schema(
    **dict.fromkeys(schemas.POSITIONS.names, schemas.TEXT)
)
TABLE_SCHEMAS = {
    "pick_history": schemas.BOOKED_PICKS,
    "article_master": schemas.ARTICLES,
    "tour_lookup": schemas.TOUR_LOOKUP,
    "kpi_history": schemas.HISTORY_LOG,
    "history_updates": schemas.HISTORY_UPDATES,
    "history_lines": schemas.HISTORY_LINES,
    "position_sheets": SHEET_SCHEMA,
    "report_runs": schemas.REPORT_RUNS,
    "storage_bins": schemas.STORAGE_BINS,
    "rack_distances": schemas.RACK_DISTANCES,
}

EDGE_CASE_STRINGS = [
    " outer spaces ",
    "semi;colon,comma",
    'a "quoted" word',
    '"',
    '""',
    'back\\slash\\"',
    "ends with\\",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nbreaks",
    "\n",
    "#hash",
    "tab\there",
    "Ünïcödé 箱 📦",
    "null",
    "x" * 3000,
]
_NON_FINITE = [math.nan, math.inf, -math.inf]
_EDGE_CASE_NUMBERS = [
    "",
    "1,5",
    " 12 ",
    "1.2e1",
    "1D",
    "NaN",
    "inf",
    "1e999",
    "１２",
    ".75",
    "5.",
    "3\n",
]
_EDGE_CASE_DATES = [
    "2023-03",
    "01.03.2023",
    "2023-02-29",
    " 2023-03-01 08:00",
    "2023-03-02T1",
    "",
]
_PICK_DAYS = [
    *(date(2023, 12, day) for day in (29, 31)),
    *(date(2024, 1, day) for day in (1, 2)),
    *(date(2024, 2, day) for day in (25, 26, 28, 29)),
    *(date(2024, 3, day) for day in (1, 4, 5)),
]
_HISTORY_DAYS = [
    *(date(2023, 2, 26) + timedelta(days=n) for n in range(10)),
    *(date(2023, 12, 28) + timedelta(days=n) for n in range(7)),
    *(date(2024, 2, 14) + timedelta(days=n) for n in range(21)),
    date(2025, 2, 28),
    date(2025, 3, 1),
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each input table as Parquet, empty if no rows are given, and return the directory."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    picks = [generator.pick() for _ in range(900)]
    articles = [generator.article(f"{n % 14:03d}") for n in range(19)]
    history = [
        generator.history_row(day, segment, hour)
        for day in _HISTORY_DAYS
        for segment in ("MOK", "D1")
        for hour in (range(23) if day.day % 5 == 0 else (8, 9))
    ]
    history += [generator.history_row(date(2024, 3, 4), "MOK", 8) for _ in range(20)]
    updates = [generator.update(generator.choice(history)) for _ in range(120)]
    return {
        "pick_history": picks
        + [generator.near_copy(generator.choice(picks)) for _ in range(200)],
        "article_master": articles + articles[:3],
        "tour_lookup": _lookup_rows(),
        "kpi_history": generator.numbered(history, "row_no"),
        "history_updates": generator.numbered(updates + updates[:10], "row_no"),
        "history_lines": generator.numbered(
            [generator.history_line() for _ in range(150)], "line_no"
        ),
        "position_sheets": [generator.sheet_row() for _ in range(200)],
        "report_runs": generator.numbered(
            [generator.run(picks) for _ in range(80)], "run_id"
        ),
        "storage_bins": [generator.storage_bin() for _ in range(150)],
        "rack_distances": [generator.way() for _ in range(70)],
    }


def _lookup_rows() -> list[dict]:
    rows = [
        ("01", 10.0, "GK"),
        ("01", 10.0, "GK"),
        ("02", 0.0, "P"),
        ("03", math.nan, "N"),
        ("04", 5.0, "GK"),
        ("04", 6.0, "GK"),
        ("05", None, None),
        ("06", math.inf, "P "),
        ("7", 2.5, ""),
        ("📦1", -1.0, "gk"),
        ("ZZ", 1.0, "X"),
        ("", 3.0, "N"),
        (None, 3.0, "N"),
        (None, None, None),
    ]
    return [dict(zip(schemas.TOUR_LOOKUP.names, row)) for row in rows]


class _RowGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object, rate: float = 0.1) -> object:
        """Return None or a random edge case with probability `rate`, otherwise `default`."""
        return self.choice([None, *edge_cases]) if self.random() < rate else default

    def id(self, prefix: str, count: int) -> object:
        return self.mostly(
            f"{prefix}{self.randrange(count)}", "", f"{prefix}1 ", "￮", "📦"
        )

    def numbered(self, rows: list[dict], column: str) -> list[dict]:
        numbers = self.sample(range(-50, 10 * len(rows)), len(rows))
        return [{**row, column: number} for row, number in zip(rows, numbers)]

    def pick(self) -> dict:
        picked_at = datetime.combine(
            self.choice(_PICK_DAYS), datetime.min.time()
        ) + timedelta(
            hours=self.choice([0, 8, 8, 9, 22, 23]),
            seconds=self.randrange(0, 3600, 100),
        )
        delay = self.choice([0, 1.5, -0.5, 30, 7200, 7200.000001, 90_000, 600_000])
        edge_case_dates = [
            0,
            -1,
            2024031,
            20240230,
            20241301,
            20240100,
            99999999,
            202403051,
            1,
        ]
        edge_case_quantities = [0.0, -0.0, -40.0, 0.5, 1e6, *_NON_FINITE]
        edge_case_levels = [
            "",
            "FLOOR",
            "1D",
            "NaN",
            " 1.5 ",
            "1e1",
            "1e999",
            "-2",
            "12\n",
            "L٣",
        ]
        return {
            "company": self.mostly("002", "001", "2", rate=0.03),
            "group_code": self.mostly("999", "998", rate=0.03),
            "status": self.mostly("OK", "ok", "OK ", "ER", rate=0.05),
            "date_packed": self.mostly(
                int(f"{picked_at:%Y%m%d}"), *edge_case_dates, rate=0.06
            ),
            "time_packed": self.mostly(
                int(f"{picked_at:%H%M%S}"), -1, 240000, 86130, 80075, 1234567
            ),
            "site": self.mostly("GSL", "D1", "D1", "gsl", "GSL ", "", "MOK", rate=0.2),
            "area": self.mostly(self.choice(["A1", "B1"]), "V1", "v1", " V1", "", "Ü1"),
            "rack": self.id("R", 4),
            "bin": self.id("", 9),
            "level_code": self.mostly(
                f"L1{self.choice([0, 1, 1, 4, 8]):07d}", *edge_case_levels
            ),
            "article_id": self.mostly(f"{self.randrange(16):03d}", "", "1", "￮", "📦"),
            "quantity": self.mostly(self.randrange(1, 30), *edge_case_quantities),
            "container_id": self.id("B", 25),
            "pick_list_id": self.mostly(self.id("K", 6), "_K1"),
            "package_id": self.mostly("P1", *EDGE_CASE_STRINGS),
            "stop_id": self.id("S", 4),
            "order_id": self.id("O", 900),
            "tour": self.mostly(f"0{self.randrange(1, 9)}07", "", "7", "📦1x"),
            "booked_at": self.mostly(picked_at + timedelta(seconds=delay)),
        }

    def near_copy(self, pick: dict) -> dict:
        overrides = self.choice(
            [
                {},
                {"booked_at": datetime(2024, 3, 6)},
                {"booked_at": None},
                {"time_packed": (pick["time_packed"] or 0) + 1},
                {"bin": None},
                {"bin": ""},
                {"quantity": 0.0},
                {"quantity": -0.0},
            ]
        )
        return pick | overrides

    def article(self, article_id: str) -> dict:
        return {
            "article_id": self.mostly(article_id, ""),
            "company": self.mostly("002", "001"),
            "group_code": "999",
            "article_name": self.mostly(self.choice(EDGE_CASE_STRINGS), ""),
            "unit_label": self.mostly("carton", "tray", ""),
            "piece_volume": self.mostly(self.uniform(10, 3000), 0.0, *_NON_FINITE),
            "pack_volume": self.mostly(self.uniform(1000, 30_000), 0.0, *_NON_FINITE),
            "pack_size": self.mostly(
                self.choice([1, 4, 8]), 0.0, -4.0, *_NON_FINITE, rate=0.2
            ),
        }

    def figures(self) -> dict:
        if self.random() < 0.1:
            return dict.fromkeys(schemas.HOURLY_KPIS)
        return {
            name: self.mostly(
                round(self.uniform(1, 2), decimals), 0.0, 1e4, 1e-9, *_NON_FINITE
            )
            for name, decimals in schemas.HOURLY_KPI_PLACES.items()
        }

    def history_row(self, day: date, segment: str, hour: int) -> dict:
        return {
            "history_id": self.mostly(None, "", *EDGE_CASE_STRINGS, rate=0.02)
            or f"{day}_{segment}_{hour}_{hour + 1}",
            "pick_date": self.mostly(day, date(2024, 2, 20), rate=0.02),
            "segment": self.mostly(segment, "", "mok", *EDGE_CASE_STRINGS, rate=0.03),
            "hour_from": self.mostly(hour, -1, 8, 23, 40, rate=0.02),
            "hour_to": self.mostly(hour + 1),
            **self.figures(),
        }

    def update(self, existing_row: dict) -> dict:
        return {
            **existing_row,
            **(self.figures() if self.random() < 0.7 else {}),
            "history_id": self.choice(
                [existing_row["history_id"]] * 4 + [f"new-{self.randrange(9)}"]
            ),
            "pick_date": self.mostly(existing_row["pick_date"]) or date(2024, 4, 1),
            "segment": existing_row["segment"] or "MOK",
            "hour_from": 8,
            "hour_to": 9,
            "batch_seq": self.randrange(-1, 4),
        }

    def history_line(self) -> dict:
        day = self.choice([date(2022, 9, 1), date(2023, 3, 1)])
        hour = self.randrange(23)
        numbers = [hour, hour + 1, *(round(self.random(), 2) for _ in range(9))]
        fields = [
            self.mostly(str(number), *_EDGE_CASE_NUMBERS, "3e9") for number in numbers
        ]
        fields += [
            self.mostly(str(day), *_EDGE_CASE_DATES),
            self.mostly("MOK", " MOK", '"'),
        ]
        fields += [self.mostly(f"{day}_MOK_{hour}_{hour + 1}", " ")]
        line = ";".join(field or "" for field in fields)
        # Deliberately malformed lines.
        malformed_lines = [
            "",
            " ",
            "hour_from;hour_to",
            line[:20],
            line + ";",
            line.replace(";", ","),
        ]
        return {"line_text": self.mostly(line, *malformed_lines, rate=0.2)}

    def sheet_row(self) -> dict:
        typed_row = self.pick() | self.article("1") | {"pick_minute": "05"}
        cells = {name: typed_row.get(name) for name in SHEET_SCHEMA.names}
        row = {
            name: None if value is None else str(value) for name, value in cells.items()
        }
        return row | {
            "pick_date": self.mostly(
                f"2023-03-0{self.randrange(1, 4)}", *_EDGE_CASE_DATES, rate=0.2
            ),
            "pick_hour": self.mostly(
                "8", "8.0", "8.5", "noon", "24", "-1", "3e9", rate=0.3
            ),
            "quantity": self.mostly(row["quantity"], *_EDGE_CASE_NUMBERS, rate=0.2),
        }

    def run(self, picks: list[dict]) -> dict:
        day = self.choice(_PICK_DAYS)
        booked_at = self.choice(picks)["booked_at"] or datetime(2024, 3, 4)
        scheduled_at = datetime.combine(day, datetime.min.time()) + timedelta(hours=29)
        started_at, requested_date = self.choice(
            [(scheduled_at, None), (booked_at, booked_at.date())]
        )
        segment = self.mostly("MOK", "D1", "", "mok", rate=0.3)
        return {
            "segment": segment,
            "started_at": started_at,
            "requested_date": requested_date,
        }

    def storage_bin(self) -> dict:
        location = {name: self.pick()[name] for name in ("area", "rack", "bin")}
        return location | {
            "capacity": self.mostly(
                self.uniform(1, 4e4), 0.0, -1.0, *_NON_FINITE, rate=0.3
            )
        }

    def way(self) -> dict:
        endpoints = {
            column: self.mostly(self.id("R", 4), "DOOR", rate=0.4)
            for column in ("from_rack", "to_rack")
        }
        meters = self.mostly(self.uniform(1, 50), 0.0, -1.0, *_NON_FINITE, rate=0.2)
        return {"area": self.pick()["area"], **endpoints, "meters": meters}
