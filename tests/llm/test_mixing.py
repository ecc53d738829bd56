"""Tests for source mixing, checked against hand-computed water-filling allocations."""

from collections import Counter
from random import Random

import pytest

from ovenroute.llm import frames, mixing
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df


def make_source_rows(sizes: dict[str | None, int]) -> list[tuple]:
    rng, rows = Random(3), []
    for source, remaining in sizes.items():
        while remaining:
            size = min(remaining, rng.randint(1, 60))
            rows.append((len(rows), "w " * size, source))
            remaining -= size
    return rows


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"B": 100, "a": 1500, "b": 14_400, "ｚ": 10_000, "😀": 3_000, None: 1_000}
    edge_case_rows = [(None, None, "a"), (0, "", "b"), (0, "", "b")]
    df = make_documents_df(spark, make_source_rows(sizes) + edge_case_rows)
    plan_df = mixing.plan_mix(df, [5, 2, 1], stratum_rows=160)
    rows = plan_df.collect()
    # Capping "B" pushes "a" over its cap too, leaving 25,200 words for a total weight of 9.
    targets = {"B": 300, "a": 4500, "b": 2800, "ｚ": 14_000, "😀": 5600, None: 2800}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == sizes
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=10)
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
    assert len(rows) == df.count()

    repartitioned_plan_df = mixing.plan_mix(
        df.repartition(5), [5, 2, 1], stratum_rows=160
    )
    assert Counter(repartitioned_plan_df.collect()) == Counter(rows)
    mixed_df = mixing.mix_documents(df, [5, 2, 1], stratum_rows=160)
    assert mixed_df.columns == df.columns
    copies_by_doc = Counter(row.doc_id for row in mixed_df.collect())
    assert copies_by_doc == {row.doc_id: row.copies for row in rows if row.copies}


def test_named_weights_with_budget_exceeding_all_caps(spark):
    df = make_documents_df(
        spark, [(1, "a b", "x"), (1, "a b", "x"), (2, "c", None), (3, "d", "y")]
    )
    plan_df = mixing.plan_mix(df, {"x": 1, None: 2}, max_epochs=2, budget=50)
    assert collect_sorted_rows(plan_df.select("doc_id", "copies")) == [
        (1, 2),
        (1, 2),
        (2, 2),
        (3, 0),
    ]


def test_mix_does_not_shuffle_text_or_serialize_it_to_python(spark, tmp_path, capsys):
    make_documents_df(spark, make_source_rows({"a": 9_000, "b": 2_000})).write.parquet(
        str(tmp_path / "table")
    )
    mixing.mix_documents(spark.read.parquet(str(tmp_path / "table")), [2, 1]).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == 1
        and "Arrow" not in plan
    )


def test_skewed_sources_meet_targets_with_and_without_broadcast(spark, monkeypatch):
    sizes = {"hot": 100_000, **{f"site{n}": 1_000 for n in range(200)}}
    rows = make_source_rows(sizes) + [
        (-1, "w " * 3_000, "hot"),
        *[(-2, "w w", "hot")] * 50,
    ]
    df = make_documents_df(spark, rows)
    plan_rows = mixing.plan_mix(df, [60, *[1] * 200], stratum_rows=300).collect()
    words_by_source = Counter()
    for row in plan_rows:
        words_by_source[row.source] += row.taken
    assert all(abs(words_by_source[row.source] - row.target) <= 30 for row in plan_rows)
    assert len({row.copies for row in plan_rows if row.doc_id == -2}) == 1

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    mixed_rows = mixing.mix_documents(df, [60, *[1] * 200], stratum_rows=300).collect()
    expected_ids = [row.doc_id for row in plan_rows for _ in range(row.copies)]
    assert sorted(row.doc_id for row in mixed_rows) == sorted(expected_ids)
