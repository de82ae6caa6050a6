"""Tests for distributed counting into a fixed number of bins."""

import numpy as np
import pytest

from tallyhouse.llm.bounded import distributed_bincount


@pytest.mark.parametrize("tasks", [1, 3])
def test_counts_beyond_float32_precision_are_independent_of_partitioning(spark, tasks):
    count_per_row = (1 << 24) + 1

    def get_bin_indices(batch):
        return (np.zeros(count_per_row, np.int32) for _ in range(len(batch)))

    counts = distributed_bincount(
        spark.range(3, numPartitions=tasks), 2, get_bin_indices
    )
    assert counts.tolist() == [np.float32(3 * count_per_row), 0]


def test_handles_counts_beyond_narrow_dtype_limits_and_empty_pages(spark):
    counts_per_row = {
        0: 127,
        1 << 16: 128,
        3 << 16: 255,
        (4 << 16) + 9: 65_535,
        5 << 16: 65_536,
    }

    def get_bin_indices(batch):
        return (
            np.repeat(list(counts_per_row), list(counts_per_row.values()))
            for _ in range(len(batch))
        )

    counts = distributed_bincount(
        spark.range(2, numPartitions=2), (5 << 16) + 1, get_bin_indices
    )
    assert {bin_idx: counts[bin_idx] for bin_idx in np.flatnonzero(counts)} == {
        bin_idx: 2 * n for bin_idx, n in counts_per_row.items()
    }
