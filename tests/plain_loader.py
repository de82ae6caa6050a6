"""Row-by-row Python reference implementation of the loads, for runs that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import DataType

from tallyhouse.schemas import FEEDS, Feed
from tallyhouse.specs import spec_sql
from tests.support import run_sql


def _cast_value(text: str | None, data_type: DataType):
    if text is None:
        return None
    match data_type.typeName():
        case "long" | "integer":
            return int(text)
        case "decimal":
            return Decimal(text).quantize(
                Decimal(10) ** -data_type.scale, ROUND_HALF_UP
            )
        case "date":
            return date.fromisoformat(text)
        case "boolean":
            return text.lower() == "true"
    return text


class ReferenceLoader:
    """Upserts a data directory's archived CSV deliveries into its base tables, held in memory as lists of tuples."""

    def __init__(self, data_dir: str):
        def fetch_rows(query: str) -> list[dict]:
            return run_sql(data_dir, query).to_pylist()

        self.tables = {
            feed: [tuple(row.values()) for row in fetch_rows(f"FROM {feed.base_table}")]
            for feed in FEEDS
        }
        self.days = sorted(
            {
                row["drop_date"]
                for row in fetch_rows("FROM stage_lines WHERE file_format = 'csv'")
            }
        )
        self._lines = [
            line
            for line in fetch_rows(spec_sql("delivered_records"))
            if line["file_format"] == "csv"
        ]

    def load_day(self, day: date) -> list[tuple]:
        """Load the four feeds and return their audit rows."""
        audit_rows, status = [], "committed"
        for feed in FEEDS:
            status, *counts = (
                self._load(feed, day) if status == "committed" else ("skipped", 0, 0, 0)
            )
            audit_rows.append((day, feed.name, status, *counts, len(self.tables[feed])))
        return audit_rows

    def _load(self, feed: Feed, day: date) -> tuple[str, int, int, int]:
        lines = [
            line
            for line in self._lines
            if (line["feed"], line["drop_date"]) == (feed.name, day)
        ]
        types = [column.dataType for column in feed.schema]
        records = [
            (*map(_cast_value, line["texts"], types), f"batch-{day}")
            for line in lines
            if not line["reason"]
        ]
        rejected_count = len(lines) - len(records)

        target_key_counts = Counter(
            row[0] for row in self.tables[feed] if row[0] is not None
        )
        inserts = [record for record in records if record[0] not in target_key_counts]
        updates = {
            record[0]: record for record in records if record[0] in target_key_counts
        }
        if len(inserts) + len(updates) < len(records):
            return "rolled_back", rejected_count, 0, 0
        self.tables[feed] = [
            updates.get(row[0], row) for row in self.tables[feed]
        ] + inserts
        return (
            "committed",
            rejected_count,
            len(inserts),
            sum(target_key_counts[key] for key in updates),
        )
