"""Tests for the large-table code paths of the shared DataFrame helpers."""

from collections import Counter

import numpy as np
import pytest

from ovenroute.llm import frames, tasks
from ovenroute.sources.scratch import Workspace


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
@pytest.mark.parametrize(
    "key, lookup_key", [("n", "int(n)"), ("unhex(md5(string(n)))",) * 2]
)
def test_large_lookup_join_matches_plain_join(spark, monkeypatch, how, key, lookup_key):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 70, nullif(id, 1)) AS n"
    )
    df = skewed_df.selectExpr("id", f"{key} AS key")
    lookup_df = (
        spark.range(0, 40_000, 7).toDF("n").selectExpr(f"{lookup_key} AS key", "n")
    )
    with Workspace(spark) as workspace:
        actual = (
            frames.attach(workspace, df, lookup_df, "key", how).drop("key").collect()
        )
    assert Counter(actual) == Counter(
        df.join(lookup_df, "key", how).drop("key").collect()
    )


def test_map_runs_does_not_split_groups_across_batches(spark):
    def get_group_sizes(batch, groups):
        return {
            "size": np.array([group.stop - group.start for group in groups], np.int64)
        }

    df = spark.range(100_000).selectExpr("IF(id < 25000, -1, id % 7) AS key")
    actual = tasks.map_runs(df, ["key"], get_group_sizes, "size BIGINT").collect()
    assert sorted(actual) == sorted(df.groupBy("key").count().select("count").collect())
