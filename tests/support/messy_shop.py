"""Small synthetic feeds with frequent data quality issues and edge cases.

Values are drawn from short lists, so that ties, boundary values, corrections and overlaps occur
many times in a few hundred rows. The malformed JSON and CSV text is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.sources.csv_files import LINE_COLUMNS
from larder.sources.feeds import (
    ITEM_LOGS,
    PROMO_LOG_COLUMNS,
    PROMO_LOGS,
    PROMOS,
    PURCHASE_LOGS,
    Feed,
)

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

ABSENT = object()
BAD_TIMES = [
    None,
    "",
    "yesterday",
    "2023-02-30T10:00:00Z",
    "2023-05-01",
    "2023-05-01T10:00:00+02:00",
    " 2023-05-01T10:00:00",
    "2023-05-01T24:00:00",
    "2023-05-01T10:00:00.1234567Z",
    "2023-05-01T10:00:00Z\n",
    "2023-05-01T23:59:60Z",
]
OUT_OF_RANGE_TIMES = [
    "1970-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2019-12-20 08:00:00",
]
BAD_JSON = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    '[{"item_key": "cut',
    "[] []",
    "{} x",
]
EDGE_CASE_NUMBERS = [
    None,
    ABSENT,
    0,
    -3,
    "4",
    "2.5",
    -2.5,
    1.49,
    " 4",
    "1e2",
    "many",
    True,
    [1],
    3 * 10**9,
]
EDGE_CASE_FIELDS = [" 5", "+5", "007", "1.234", "2023-13-01", "3000000000"]


def arrow_table(columns: dict[str, str], rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the given Spark column types."""
    schema = pa.schema(
        [(name, ARROW_TYPES[spark_type]) for name, spark_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def write_table(path: Path, columns: dict[str, str], rows: list[tuple]) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(columns, rows), path)


class DirtyFeedGenerator:
    """Generates the three feeds and their CSV exports deterministically from a seed."""

    def __init__(self, seed: int = 0, orders: int = 400):
        self._random = random.Random(seed)
        self._items = [_key("item", n) for n in range(12)] + [
            "OLD-Item ",
            " ",
            "grüße",
            "🍫",
            "ｚ",
        ]
        self._customers = [_key("customer", n) for n in range(30)] + [
            " guest",
            "",
            None,
        ]
        midnights = [datetime(2023, 1, 1) + timedelta(days=73 * n) for n in range(11)]
        offsets = [
            timedelta(),
            timedelta(hours=2.5),
            timedelta(days=11, hours=2.5, seconds=0.12),
        ]
        self._instants = [day + offset for day in midnights for offset in offsets]
        self.rows = {
            ITEM_LOGS.name: self._with_copies(
                [self._log(n) for n in range(orders // 2)]
            ),
            PROMOS.name: self._with_copies(
                [self._promotion() for _ in range(orders // 4)]
            ),
            PURCHASE_LOGS.name: self._with_copies(
                [row for n in range(orders) for row in self._deliveries(n)]
            ),
        }

    def write(self, output_dir: Path) -> str:
        """Write all seven tables to `output_dir` and return its path."""
        for feed in (ITEM_LOGS, PROMOS, PURCHASE_LOGS):
            write_table(
                output_dir / f"{feed.name}.parquet", feed.columns, self.rows[feed.name]
            )
            write_table(
                output_dir / f"{feed.csv_name}.parquet",
                LINE_COLUMNS,
                self._csv_lines(feed),
            )
        write_table(
            output_dir / f"{PROMO_LOGS}.parquet",
            PROMO_LOG_COLUMNS,
            self._promotion_log(),
        )
        return str(output_dir)

    def _mostly(self, default, alternatives: list, alternative_rate: float = 0.15):
        return (
            self._random.choice(alternatives)
            if self._random.random() < alternative_rate
            else default
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.sample(rows, len(rows) // 10)
        return self._random.sample(rows, len(rows))

    def _item(self) -> str | None:
        item = self._mostly(self._random.choice(self._items), self._items[:1], 0.33)
        return self._mostly(item, [None], 0.03)

    def _time_text(self, event_time: datetime) -> str | None:
        text = event_time.isoformat(self._random.choice("T ")) + self._random.choice(
            ["Z", ""]
        )
        return self._mostly(text, BAD_TIMES + OUT_OF_RANGE_TIMES, 0.1)

    def _arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            hours=self._mostly(1, [-5, 0, 24, 25, 24 * 90, 24 * 300], 0.35)
        )

    def _json(self, value) -> str | None:
        indent = self._mostly(None, [1])
        ensure_ascii = self._mostly(False, [True])
        return self._mostly(
            json.dumps(value, indent=indent, ensure_ascii=ensure_ascii), BAD_JSON, 0.08
        )

    def _log(self, index: int) -> tuple:
        choice, mostly = self._random.choice, self._mostly
        names = [
            mostly(
                _drop_absent_fields(lang=choice(["en", "fi", "EN", None]), value=text),
                [None, "en", 5],
            )
            for text in self._random.sample(
                ['Nut "Mix", salty', "Hölmö\\", "豆", None, 7], 3
            )
        ]
        pricing = _drop_absent_fields(
            currency=mostly(" EUR", ["eur", "USD ", "\tEUR", None, ABSENT, 978]),
            product_base_price=mostly(
                choice([1.2, 2.5, 3.99]), [*EDGE_CASE_NUMBERS, 2.34565, 20000], 0.4
            ),
            vat_rate_in_percent=mostly(
                choice([14, 9.5]), [None, None, 0, -100, -5, 90, "24"], 0.4
            ),
        )
        payload = _drop_absent_fields(
            brand_name=mostly(
                choice(["Acme", "Brès"]), [None, ABSENT, 12, "", "null", "a\tb/c"]
            ),
            item_category=mostly(
                choice(["Nuts", "Crisps"]), [None, ABSENT, "nuts", {"a": 1}]
            ),
            name=mostly(names, [None, ABSENT, [], names[:1], "plain"]),
            number_of_units=mostly(1, EDGE_CASE_NUMBERS),
            weight_in_grams=mostly(100, [*EDGE_CASE_NUMBERS, 10001]),
            price_attributes=mostly(
                [pricing], [[], [None, pricing], [pricing, {}], pricing], 0.08
            ),
            time_item_created_in_source_utc=self._time_text(choice(self._instants)),
        )
        event_time = choice(self._instants)
        time_text = self._time_text(event_time)
        arrival_time = self._arrival(event_time)
        return (
            _key("log", index),
            self._item(),
            time_text,
            self._json(payload),
            arrival_time,
        )

    def _promotion(self) -> tuple:
        choice, mostly = self._random.choice, self._mostly
        start = choice(self._instants).date() - timedelta(
            days=choice([-1, 0, 0, 6, 7, 14])
        )
        duration = timedelta(days=choice([-1, 0, 6, 6, 80]))
        end = mostly(start + duration, [None, date(2099, 12, 31)], 0.06)
        promo_type = mostly("discount", [None, "", "bundle"])
        discount = mostly(choice([5, 10, 30]), [None, None, 0, -5, 100, 150], 0.3)
        return mostly(start, [None], 0.03), end, self._item(), promo_type, discount

    def _promotion_log(self) -> list[tuple]:
        """Generate each promotion's initial state, plus random updates, withdrawals and redeliveries."""
        rows = []
        for key, state in enumerate(self.rows[PROMOS.name], start=2**40):
            arrival_time = self._random.choice(self._instants)
            rows.append((key, *state, False, arrival_time))
            while self._random.random() < 0.5:
                arrival_time += timedelta(days=self._random.choice([1, 100, 250]))
                state = self._mostly(state, [self._promotion()], 0.5)
                rows.append(
                    (
                        key,
                        *state,
                        self._random.choice([True, False, None]),
                        arrival_time,
                    )
                )
        return self._with_copies(rows)

    def _deliveries(self, index: int) -> list[tuple]:
        """Generate an order's initial state, plus random redeliveries and corrections."""
        key = _key("order", index)
        order_id = self._mostly(key, [f"old-{index}-", key.upper()])
        event_time = self._random.choice(self._instants)
        state, arrival_time = self._order_state(order_id, event_time), self._arrival(
            event_time
        )
        rows = [(*state, arrival_time)]
        while self._random.random() < 0.3:
            arrival_time += timedelta(days=self._random.choice([1, 100, 250]))
            event_time = self._mostly(
                event_time, [ts for ts in self._instants if ts <= arrival_time], 0.6
            )
            state = self._mostly(self._order_state(order_id, event_time), [state], 0.3)
            rows.append((*state, arrival_time))
        return rows

    def _order_state(self, order_id: str, event_time: datetime) -> tuple:
        choice, mostly = self._random.choice, self._mostly
        entries = [
            _drop_absent_fields(
                item_count=mostly(
                    self._random.randint(1, 4), [*EDGE_CASE_NUMBERS, 1001]
                ),
                item_key=mostly(self._item(), ["unknown", "", ABSENT, 17], 0.06),
            )
            for _ in range(choice([1, 2, 3, 4, 12]))
        ]
        basket = [mostly(entry, [None, 3, "text", [entry]], 0.04) for entry in entries]
        amounts = [
            mostly(
                Decimal(self._random.randint(0, 2000)) / 100,
                [None, Decimal("-250.00")],
                0.08,
            )
            for _ in range(3)
        ]
        customer = mostly(choice(self._customers), self._customers[:1], 0.33)
        distance = mostly(self._random.randint(0, 12000), [None, -1, 250000, 250001])
        return (
            self._time_text(event_time),
            order_id,
            customer,
            distance,
            *amounts,
            self._json(basket),
        )

    def _csv_lines(self, feed: Feed) -> list[tuple]:
        header = ",".join(feed.fields)
        files = {
            "a.csv": [header.upper()],
            "b.csv": [header],
            "extra.csv": [f"{header},note,note"],
            "swapped.csv": [",".join(reversed(feed.fields))],
            "headless.csv": [None],
        }
        for row in self.rows[feed.name]:
            file_name = self._mostly(
                self._random.choice(["a.csv", "b.csv"]), list(files)
            )
            files[file_name].append(self._csv_line(row[: len(feed.fields)]))
        files["only_header.csv"] = [header]
        return [
            (file_name, line_no, line)
            for file_name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
            if line is not None and self.rows[feed.name]
        ]

    def _csv_line(self, values: tuple) -> str:
        fields = []
        for value in values:
            text = "" if value is None else str(value).replace("\n", " ")
            text = self._mostly(text, EDGE_CASE_FIELDS, 0.02)
            quoted = '"' + text.replace('"', '""') + '"'
            fields.append(
                quoted if '"' in text or "," in text else self._mostly(text, [quoted])
            )
        line = ",".join(fields)
        malformed_lines = [
            "",
            line[: len(line) // 2],
            f"{line},",
            f'x"{line}',
            f'{line}"',
        ]
        return self._mostly(line, malformed_lines, 0.1)


def _key(entity: str, index: int) -> str:
    return md5(f"{entity} {index}".encode()).hexdigest()


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}
