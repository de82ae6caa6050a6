"""Status constants, builders and predicates for run log entries. Statuses are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Model statuses are success, error or skipped; test statuses are pass, fail, warn or skipped.
FAILED = ("error", "fail")
WARNED = ("warn",)
SUCCEEDED = ("success", "pass")
SKIPPED = ("skipped",)

# Project name used in this library's node IDs, and the separator between model and rule in test names.
PROJECT, RULE_SEPARATOR = "tallyhouse", "__"


def make_log_entry(
    node_type: str, name: str, status: str, seconds: float | None = None
) -> dict:
    """Build a log entry for one of this library's `model`, `test` or `load` nodes, without run metadata."""
    return {
        "unique_id": f"{node_type}.{PROJECT}.{name}",
        "model_name": name,
        "status": status,
        "execution_time": seconds,
    }


def rule_node_name(model: str, rule: str) -> str:
    return f"{model}{RULE_SEPARATOR}{rule}"


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def is_model() -> Column:
    """Check whether the entry is for a model rather than a test."""
    return col("unique_id").startswith("model.")


def is_timed() -> Column:
    """Check whether the entry has a finite duration. NaN is excluded because Spark orders it above infinity."""
    return F.abs("execution_time") < float("inf")
