"""Monthly statements, page flows, incomplete rows and activity bouts."""

from __future__ import annotations

import json

import pytest

from quarry.plans import clickstream


def test_top_targets_without_a_title(spark):
    rows = [(None, "x", 5), (None, "y", 9), (None, None, 1), ("a", None, 7), ("a", "x", 7), ("b", "x", 1)]
    found = clickstream.top_targets(spark.createDataFrame(rows, "curr_title string, prev_title string, n int"), k=2)
    assert sorted(map(tuple, found.collect())) == [(1, None, 15, "y", 9), (2, "a", 14, None, 7)]
