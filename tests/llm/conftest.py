from __future__ import annotations

import pyarrow.parquet
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir) -> dict[str, pyarrow.Table]:
    """Load the sample corpus and its auxiliary tables, keyed by table name."""
    table_names = ("documents", "labels", "benchmark", "pages")
    return {
        name: pyarrow.parquet.read_table(f"{sample_dir}/{name}.parquet")
        for name in table_names
    }
