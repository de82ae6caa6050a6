"""Tests for the operators' effects on session configuration and executor resources."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import resources, shingles


def test_default_arrow_batch_size_does_not_override_session_config(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(resources.ARROW_BATCH_BYTES_KEY, "32m")
    for session in (default_session, tuned_session):
        resources.set_default_arrow_batch_size(session)
    assert [
        session.conf.get(resources.ARROW_BATCH_BYTES_KEY)
        for session in (default_session, tuned_session)
    ] == ["4m", "32m"]


@pytest.mark.parametrize("own, within", [(None, "true"), ("false", "false")])
def test_restores_shuffle_cleanup_config_after_failure(spark, own, within):
    session = spark.newSession()
    if own:
        session.conf.set(resources.SHUFFLE_CLEANUP_KEY, own)
    with pytest.raises(InterruptedError), resources.short_lived_shuffles(session):
        assert session.conf.get(resources.SHUFFLE_CLEANUP_KEY) == within
        raise InterruptedError
    assert session.conf.get(resources.SHUFFLE_CLEANUP_KEY, None) == own


def test_counts_frequent_shingles_in_every_window_including_last():
    shingle_sets = [
        np.array(values) for values in ([1, 2], [1, 3], [1, 2], [7], [7], [7], [7])
    ]
    counts = [
        batch.to_pydict()
        for batch in shingles.count_frequent_shingles(shingle_sets, window=6)
    ]
    assert counts == [{"shingle": [1], "count": [1]}, {"shingle": [7], "count": [2]}]
    assert not list(shingles.count_frequent_shingles([]))
