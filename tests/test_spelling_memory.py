"""Tests that spelling grouping avoids broadcasts and size estimate growth across iterations."""

from __future__ import annotations

import pytest

from tests.test_plans import get_physical_plan
from trovemark.operators.components import connected_components
from trovemark.operators.edits import links_within_one_edit, nearest_within_two_edits


@pytest.mark.parametrize("join", [links_within_one_edit, nearest_within_two_edits])
def test_join_keys_are_not_broadcast_for_small_input(spark, join):
    columns = ("id AS number", "'axe ' || id AS text", "id < 99 AS known")
    matches_df = join(spark.range(200).selectExpr(*columns))
    assert matches_df.collect() and "Broadcast" not in get_physical_plan(matches_df)


def test_connected_components_avoids_broadcasts_and_bounds_size_estimate(spark):
    components_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    rows = components_df.collect()
    assert len(rows) == 41 and len({row.component for row in rows}) == 1
    size_estimate = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert size_estimate.bit_length() < 500 and "Broadcast" not in get_physical_plan(
        components_df
    )
