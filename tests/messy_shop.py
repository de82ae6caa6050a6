"""Generate a small shop dataset full of schema-valid edge cases. All people and input lines are synthetic.

Values are drawn from short lists to produce duplicate keys, ties and exact boundary values. Each key column is skewed
so that one hot key holds about a third of the rows, and every nullable column contains some nulls.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tallyhouse.schemas import FEEDS, ORDERS, Feed
from tests.support import utc, write_inputs

TODAY = date(2025, 7, 1)

_NAMES = [
    "ann",
    "ANN",
    " ann ",
    "mary-ann o'neil",
    "Émile",
    "зоя д'арк",
    "",
    "a=b c`d_e",
    'quoted "lee", jr',
]
_EMAILS = [
    "ann@shop.example",
    "Ann@Shop.example",
    "none@shop.example",
    "",
    "no-at-sign",
    "a@b@c.example",
    "x@y.z",
]
_AMOUNTS = [
    "0",
    "0.01",
    "0.0099",
    "-25.5",
    "25.5",
    "100",
    "166.6667",
    "500",
    "5000",
    "1000000",
    "1000000.0001",
]
_DAYS_AGO = [-20, 0, 1, 2, 7, 8, 9, 30, 31, 90, 91, 122, 200, 365, 366, 500]

_CHOICES = {
    "order_date": [TODAY - timedelta(days) for days in _DAYS_AGO],
    "shipping_address": [
        "1 Elm Way",
        "1 elm way",
        '2 "Oak" Road, Flat 3',
        "",
        "C:\\door",
        "x" * 3000,
    ],
    "order_status": ["completed"] * 7
    + ["returned", "returned", "cancelled", "Completed", "completed "],
    "payment_method": ["paypal", "credit_card", "Cash on Delivery", "PayPal", ""],
    "total_amount": [Decimal(amount) for amount in _AMOUNTS],
    "quantity": [1, 1, 1, 2, 2, 3, 0, -2, 1000, 1001],
    "unit_price": [
        Decimal(price) for price in ("25.50", "25.50", "100", "0.01", "0", "-5")
    ],
    "discount": [
        Decimal(rate) for rate in ("0", "0", "0.10", "0.33", "1", "-0.10", "15")
    ],
    "first_name": _NAMES,
    "last_name": _NAMES,
    "email": _EMAILS + [f"person{i}@shop.example" for i in range(40)],
    "gender": ["male", "M", "FEMALE", "f", " f", "x", ""],
    "date_of_birth": [
        date(1900, 1, 1),
        date(1925, 12, 31),
        date(1980, 2, 29),
        date(2007, 7, 5),
        date(2026, 3, 1),
    ],
    "registration_date": [
        date(1995, 1, 1),
        date(1995, 1, 2),
        date(2020, 5, 5),
        TODAY,
        date(2026, 1, 1),
    ],
    "country": ["Aland", "aland", "Öland", ""],
    "city": ["Port", "Bay"],
    "product_name": ["Lamp", 'Lamp, "large"', ""],
    "category": ["Toys", "toys", "Books"],
    "brand": ["Acme", ""],
    "price": [Decimal(price) for price in ("25.50", "9.99", "0")],
    "currency": ["USD", "EUR"],
    "is_active": [True, False],
}
_ID_RANGES = {"order_id": 90, "order_item_id": 400, "customer_id": 40, "product_id": 12}

# Borderline valid and invalid field values for type parsing.
_EDGE_CASE_CSV_FIELDS = [
    *(
        '"12,50"',
        "1e3",
        " 7",
        "7 ",
        "+7",
        "007",
        "7.",
        ".5",
        "0.005",
        "99.995",
        "2147483648",
        "9" * 20,
        "٣",
    ),
    *("2025-02-30", "2025-2-3", "0000-01-01", "2024-02-29", "TRUE", "yes"),
    *('""', '"a""b"', 'a"b', '"a"b', '"open', "#x"),
]
_EDGE_CASE_JSON_VALUES = [
    '"7"',
    "7.0",
    "1e2",
    "true",
    "[7]",
    "{}",
    '""',
    "9" * 20,
    '"2025-02-30"',
    '"2024-02-29"',
    "0.00005",
]


class _ShopDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, column: str):
        if self.chance(0.08):
            return None
        if column in _ID_RANGES:
            return (
                1 if self.chance(0.3) else self.random.randint(-2, _ID_RANGES[column])
            )
        return self.random.choice(_CHOICES[column])

    def records(self, feed: Feed, count: int) -> list[dict]:
        """Generate a mix of new records, exact duplicates and duplicates with one value changed."""
        records = []
        for _ in range(count):
            if records and self.chance(0.3):
                column = self.random.choice(feed.value_columns)
                records.append(
                    self.random.choice(records)
                    | ({column: self.value(column)} if self.chance(0.4) else {})
                )
            else:
                records.append({column: self.value(column) for column in feed.columns})
        return records

    def landed(self, records: list[dict]) -> list[dict]:
        landing_ids = self.random.sample(range(len(records)), len(records))
        delays = (
            timedelta(hours=self.random.choice([0, 1, 24, 25, 49, 72, 73]))
            for _ in records
        )
        return [
            record
            | {"landing_id": landing_id, "landed_at": utc("2025-07-29 23:00") + delay}
            for record, landing_id, delay in zip(records, landing_ids, delays)
        ]

    def csv_line(self, record: dict) -> str | None:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            is_quoted = value is not None and (
                not text or set(text) & set(',"') or self.chance(0.2)
            )
            return '"' + text.replace('"', '""') + '"' if is_quoted else text

        fields = [format_field(value) for value in record.values()]
        if self.chance(0.35):
            fields[self.random.randrange(1, len(fields))] = self.random.choice(
                _EDGE_CASE_CSV_FIELDS
            )
        line = ",".join(fields)
        malformed = [None, "", "  ", line + ",", line[:9], ",".join(record)]
        return self.random.choice(malformed) if self.chance(0.15) else line

    def json_line(self, record: dict) -> str | None:
        fields = {
            name: (
                str(value)
                if isinstance(value, Decimal)
                else json.dumps(value, default=str)
            )
            for name, value in self.random.sample(list(record.items()), len(record))
        }
        if self.chance(0.4):
            fields[self.random.choice([*list(record)[1:], "extra"])] = (
                self.random.choice(_EDGE_CASE_JSON_VALUES)
            )
        line = (
            "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"
        )
        malformed = [
            None,
            "",
            " ",
            "{}",
            "null",
            line[:-1],
            line + " x",
            line + line,
            f"[{line}]",
            line.replace('"', "'"),
        ]
        return self.random.choice(malformed) if self.chance(0.2) else line

    def stage_lines(self) -> list[dict]:
        lines = []
        for feed, file_format in [*((feed, "csv") for feed in FEEDS), (ORDERS, "json")]:
            for day in range(3):
                keys = [*self.random.sample(range(-2, 30), 20), None, None]
                # Duplicate new keys are allowed. Duplicates of a key loaded on an earlier day roll back the delivery.
                keys += [1000 + day] * 2 + [999 + day] * (2 if self.chance(0.25) else 1)
                records = [
                    record | {feed.key: key}
                    for record, key in zip(self.records(feed, len(keys)), keys)
                ]
                for name, file_records in (
                    ("a b+c%20", records[::2]),
                    ("é=2", records[1::2]),
                    ("empty", []),
                ):
                    texts = [
                        getattr(self, f"{file_format}_line")(record)
                        for record in file_records
                    ]
                    if file_format == "csv":
                        texts.insert(
                            0,
                            self.random.choice(
                                [
                                    ",".join(feed.columns),
                                    None,
                                    self.csv_line(records[0]),
                                ]
                            ),
                        )
                    metadata = {
                        "feed": feed.name,
                        "file_format": file_format,
                        "drop_date": TODAY + timedelta(day),
                    }
                    metadata["file_name"] = (
                        f"{feed.name}/{metadata['drop_date']}/{name}.{file_format}"
                    )
                    lines += [
                        metadata | {"line_no": line_no, "line": text}
                        for line_no, text in enumerate(texts, 1)
                    ]
        self.random.shuffle(lines)
        return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]

    def run_log(self) -> list[dict]:
        statuses = ["success"] * 8 + [
            "error",
            "error",
            "fail",
            "pass",
            "warn",
            "skipped",
            "skipped",
            "Success",
            None,
        ]
        durations = [2.5] * 12 + [1.0, 3.25, 4.0, 0.0, -1.0, None, math.nan, math.inf]
        rows = []
        for _ in range(700):
            model = "a" if self.chance(0.3) else self.random.choice("abcdefgz")
            run = self.random.randrange(60)
            rows.append(
                {
                    "unique_id": self.random.choice(
                        [f"model.shop.{model}"] * 8 + [f"test.shop.{model}.1", None]
                    ),
                    "model_name": model,
                    "status": self.random.choice(statuses),
                    "execution_time": (
                        90.0 if self.chance(0.03) else self.random.choice(durations)
                    ),
                    "execution_date": utc("2025-07-02 12:00")
                    - timedelta(hours=18 * (run + self.random.randrange(2))),
                    "batch_id": f"run-{run}",
                }
            )
        return rows + rows[:30]

    def run_results(self) -> list[dict]:
        results = [
            {
                "unique_id": "model.shop.a",
                "status": "success",
                "execution_time": 1.5,
                "nested": {"status": "no"},
            },
            {"execution_time": 2, "unique_id": "test.shop.é.9f"},
            {"unique_id": 7, "status": True, "execution_time": "3"},
            *(
                {"unique_id": unique_id}
                for unique_id in ("", "one.dot", "empty.name.", None)
            ),
            *(None, 5, "text", [], {}),
        ]
        payload = json.dumps({"results": results})
        documents = [
            payload,
            json.dumps({"results": results[:2] * 2}, indent=2),
            payload[:-9],
            payload + " x",
            f"[{payload}]",
        ]
        documents += [
            None,
            "",
            "{}",
            '{"results": []}',
            '{"results": "none"}',
            '{"results": {"status": "success"}}',
        ]
        runs = [
            (f"run-{i}", utc("2025-07-03"), document)
            for i, document in enumerate(documents)
        ]
        return runs + runs[:3]


def write_messy_shop(data_dir: Path, seed: int = 1) -> str:
    generator, tables = _ShopDataGenerator(seed), {}
    for feed, count in zip(FEEDS, (260, 700, 110, 40)):
        records = generator.records(feed, count)
        base_records, landing_records = records[: count * 3 // 5], records[count // 2 :]
        tables[feed.base_table] = [
            record | {"batch_id": f"run-{generator.random.randrange(55, 65)}"}
            for record in base_records
        ]
        tables[feed.landing_table] = generator.landed(landing_records)
    # Covers a diamond, a duplicate edge, a cycle, a self-reference and a chain through a model missing from the run log.
    edges = ["ab", "ac", "bd", "cd", "cd", "de", "ef", "fe", "gg", "fx", "xg"]
    return write_inputs(
        data_dir,
        **tables,
        stage_lines=generator.stage_lines(),
        run_log=generator.run_log(),
        run_results=generator.run_results(),
        model_refs=[(child, parent) for parent, child in edges],
    )
