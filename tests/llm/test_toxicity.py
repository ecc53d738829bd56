"""Tests for toxicity model smoothing and held-out accuracy. The toxic terms are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ovenroute.llm import bigram_counts, bigrams, frames, queries, weighing
from ovenroute.llm.toxicity import ToxicityModel
from ovenroute.llm.words import ALPHANUMERIC, Words
from ovenroute.sources.scratch import Workspace
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def kneser_ney_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed P(word | history) from counts indexed by class, history and word."""

    def interpolate(counts: np.ndarray, lower_order_probs: np.ndarray) -> np.ndarray:
        discounted = np.maximum(counts - 0.75, 0) / np.maximum(
            counts.sum(axis=-1, keepdims=True), 1
        )
        return (
            discounted
            + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order_probs
        )

    pooled_counts = counts.any(axis=0).sum(axis=0) + 1.0
    continuation_probs = interpolate(
        (counts > 0).sum(axis=1, keepdims=True), pooled_counts / pooled_counts.sum()
    )
    return interpolate(counts, continuation_probs)


def fit_toxicity_model(spark, toxic: list[str], non_toxic: list[str]) -> ToxicityModel:
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + non_toxic))]
    train_df = make_documents_df(spark, list(enumerate(toxic + non_toxic)))
    return ToxicityModel.fit(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_kneser_ney_backs_off_to_continuation_then_pooled_counts():
    counts = np.array([[[4, 0], [0, 0]], [[1, 3], [2, 0]]], float)
    probs = kneser_ney_probabilities(counts)
    assert probs.sum(axis=2) == pytest.approx(1)
    # Word 1 follows one distinct history and word 0 follows two: pooled probabilities 2/5 and 3/5.
    assert probs[0, :, 1] == pytest.approx([0.75 / 4 * 0.75 * 0.4, 0.75 * 0.4])
    assert probs[1, 0, 1] == pytest.approx(
        2.25 / 4 + 1.5 / 4 * (0.25 / 3 + 1.5 / 3 * 0.4)
    )


def test_held_out_auc_and_f1_meet_thresholds(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    toxic, score, predicted = np.array(
        labelled_df.select("toxic", "score", "predicted").collect()
    ).T
    assert (np.sign(score[toxic == 1, None] - score[toxic == 0]).mean() + 1) / 2 >= 0.85
    assert 2 * (toxic * predicted).sum() / (toxic.sum() + predicted.sum()) >= 0.75


def test_flags_unseen_stem_variants_but_not_duplicated_boilerplate(spark):
    rng = Random(10)
    boilerplate = generate_text(rng, 60)
    toxic = [
        f"{generate_text(rng, 30)} Grumx{n} {generate_text(rng, 30)} grumxy"
        for n in range(40)
    ]
    toxic += [f"{boilerplate} grumxer grumxy"] * 50
    texts = toxic + [generate_text(rng, 60) for _ in range(400)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (-7, None),
    ]
    train_df = make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    model = ToxicityModel.fit(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    test_rows = [
        (1, f"GRUMXISH {generate_text(rng, 60)} grumxes"),
        (2, boilerplate),
        *make_edge_case_rows(),
    ]
    scored = model.score(make_documents_df(spark, test_rows)).collect()
    assert len(scored) == len(test_rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.score >= 0.3] == [1]


def test_single_class_training_gives_constant_low_score(spark):
    documents_df = make_documents_df(
        spark, [(n, generate_text(Random(n), 20 * n)) for n in range(9)]
    )
    model = ToxicityModel.fit(
        documents_df, spark.createDataFrame([(n, 0) for n in range(9)], LABELS_SCHEMA)
    )
    scores = [row.score for row in model.score(documents_df).collect()]
    assert scores == pytest.approx([1 / 11] * 9, abs=1e-3)


def test_fit_counts_all_labelled_rows_with_broadcast_or_shuffle(spark, monkeypatch):
    rng = Random(4)
    rows = [
        (n, generate_text(rng, 40) + f" grumx{n}" * 4 * (n % 5 == 0))
        for n in range(300)
    ]
    rows += [rows[0], (300, None), (301, "")]
    labels_by_id = {n: int(n % 5 == 0) for n in range(302) if n % 7 != 3}
    train_dfs = make_documents_df(spark, rows), spark.createDataFrame(
        list(labels_by_id.items()), LABELS_SCHEMA
    )
    model = ToxicityModel.fit(*train_dfs)

    occurrences = []
    for doc_id, text in rows:
        if doc_id in labels_by_id:
            hashes = (
                Words.of(pa.array([text], pa.string()), ALPHANUMERIC)
                .hashes()
                .view(np.int64)
            )
            occurrences += [
                (labels_by_id[doc_id], *bigram) for bigram in zip([0, *hashes], hashes)
            ]
    labels, history_hashes, word_hashes = np.array(occurrences).T
    history_idx, word_idx = (
        np.unique(hashes, return_inverse=True)[1]
        for hashes in (history_hashes, word_hashes)
    )
    counts = np.zeros((2, history_idx.max() + 1, word_idx.max() + 1), np.float32)
    np.add.at(counts, (labels, history_idx, word_idx), 1)
    non_toxic_logp, toxic_logp = np.log(
        kneser_ney_probabilities(counts)[:, history_idx, word_idx]
    )
    expected_df = spark.createDataFrame(
        pa.table(
            {
                "h": history_hashes,
                "w": word_hashes,
                "ratio": toxic_logp - non_toxic_logp,
            }
        )
    )
    assert model.slope > 0
    assert dict(model.models.bigrams.select("key", "ratio").collect()) == pytest.approx(
        dict(expected_df.selectExpr("xxhash64(h, w)", "ratio").collect()), abs=1e-5
    )

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    shuffle_model = ToxicityModel.fit(*train_dfs)
    for name, df in vars(model.models).items():
        assert sorted(getattr(shuffle_model.models, name).collect()) == sorted(
            df.collect()
        )
    assert (shuffle_model.slope, shuffle_model.intercept) == (
        model.slope,
        model.intercept,
    )


def test_scores_are_independent_of_passes_shards_and_hot_keys(spark, monkeypatch):
    rng = Random(5)
    toxic = [f"{generate_text(rng, 30)} of the grumx{n % 9}" for n in range(40)] * 2
    non_toxic = [generate_text(rng, 40) for _ in range(150)]
    test_df = make_documents_df(
        spark, [*enumerate(toxic[:9] + non_toxic[:9]), *make_edge_case_rows()]
    )
    expected = fit_toxicity_model(spark, toxic, non_toxic).score(test_df).collect()

    def get_top_keys(df, key, _):
        return [row[key] for row in df.groupBy(key).count().sort("count").tail(9)]

    monkeypatch.setattr(bigram_counts, "busy_keys", get_top_keys)
    monkeypatch.setattr(bigram_counts, "USES_PER_SHARD", 1_000)
    monkeypatch.setattr(weighing, "KEYS_PER_SHARD", 4_000)
    monkeypatch.setattr(bigrams, "WORDS_PER_PASS", 8_000)
    scored = fit_toxicity_model(spark, toxic, non_toxic).score(test_df).collect()
    assert sorted(scored, key=str) == sorted(expected, key=str)


def test_bigram_counts_stay_packed_and_are_complete_for_hot_keys(spark, monkeypatch):
    examples = [(f"of the w{n % 50} of w{n}", n % 2) for n in range(600)]
    examples_df = spark.createDataFrame(examples, "text STRING, toxic INT")
    of_hash, the_hash = (
        Words.of(pa.array(["of the"]), ALPHANUMERIC).hashes().view(np.int64)[:, None]
    )
    hot_keys = {
        "history": [*of_hash.tolist(), *the_hash.tolist()],
        "key": [*bigram_counts.hash_bigrams(of_hash, the_hash)],
    }
    monkeypatch.setattr(bigram_counts, "busy_keys", lambda _, key, __: hot_keys[key])
    monkeypatch.setattr(bigram_counts, "USES_PER_SHARD", 1_000)
    with Workspace(spark) as workspace:
        counts = bigram_counts.BigramCounts(workspace, examples_df, 3_000, 1)
        rows = counts.beside(0, counts.words().select("word", "uses")).collect()
        assert counts._parcels.count() <= 16
    assert len(rows) == 702 and sum(row.n0 + row.n1 for row in rows) == 3_000
    (row,) = (row for row in rows if row.word == the_hash[0])
    assert (row.n0, row.n1, row.seen0, row.seen1, row.uses) == (300, 300, 25, 25, 600)
    assert (row.all0, row.all1, row.kinds0, row.kinds1) == (600, 600, 301, 301)


def test_weight_sums_match_join_for_common_rare_and_unknown_keys(spark):
    rng = Random(7)
    key_lists = [rng.choices(range(-20, 400), k=n) for n in range(1, 60)]
    rows = [(n, " ".join(map(str, keys))) for n, keys in enumerate(key_lists)]
    texts_df = spark.createDataFrame(rows, "text_id BIGINT, text STRING")
    weights_df = spark.range(300).selectExpr(
        "id AS key", "int(7 * id - 700) AS weight", "IF(id < 50, 9, NULL) AS uses"
    )

    def extract_keys(batch):
        tokens = pc.split_pattern(batch["text"], " ")
        return (
            pc.list_parent_indices(tokens).to_numpy(),
            tokens.flatten().cast("int64").to_numpy(),
        )

    with Workspace(spark) as workspace:
        sums = dict(
            weighing.weigh_texts(
                workspace, texts_df, extract_keys, weights_df, 5_000_000
            ).collect()
        )
    assert sums == {
        n: sum(7 * k - 700 for k in keys if 0 <= k < 300)
        for n, keys in enumerate(key_lists)
    }


def test_common_zero_weight_keys_are_not_shuffled(spark, monkeypatch):
    texts_df = spark.range(20).selectExpr("id AS text_id", "'' AS text")
    weights_df = spark.createDataFrame(
        [(5, 0, 900), (6, 3, None)], "key BIGINT, weight INT, uses INT"
    )
    original_shuffle = weighing.map_numbered_groups
    shuffled_rows = []

    def spy_on_shuffle(packed_df, *args):
        shuffled_rows.extend(packed_df.filter(f"kind = {weighing._USES}").collect())
        return original_shuffle(packed_df, *args)

    def extract_keys(batch):
        return np.arange(len(batch)).repeat(4), np.tile([5, 5, 6, 5], len(batch))

    monkeypatch.setattr(weighing, "map_numbered_groups", spy_on_shuffle)
    with Workspace(spark) as workspace:
        sums = weighing.weigh_texts(
            workspace, texts_df, extract_keys, weights_df, 82
        ).collect()
    assert sorted(sums) == [(n, 3) for n in range(20)]
    assert (
        np.frombuffer(b"".join(row["keys"] for row in shuffled_rows), np.int64).tolist()
        == [6] * 20
    )


def test_sums_have_one_row_per_text_regardless_of_pass_count(spark, monkeypatch):
    rng = Random(8)
    toxic = [f"{generate_text(rng, 30)} grumx{n % 9}" for n in range(20)]
    non_toxic = [generate_text(rng, 30) for _ in range(60)]
    models = fit_toxicity_model(spark, toxic, non_toxic).models
    rows = list(enumerate([*toxic, *non_toxic, "", None]))
    texts_df = spark.createDataFrame(rows, "text_id BIGINT, text STRING")
    monkeypatch.setattr(
        bigrams, "summarise", lambda sums_df, *_, **__: sorted(sums_df.collect())
    )
    with Workspace(spark) as workspace:
        single_pass_sums = models.log_ratios(workspace, texts_df, 2_500)
        monkeypatch.setattr(bigrams, "WORDS_PER_PASS", 100)
        assert models.log_ratios(workspace, texts_df, 2_500) == single_pass_sums
    assert [row.text_id for row in single_pass_sums] == list(range(82))
    assert all(row.weight > 0 for row in single_pass_sums[:20])


def test_partial_sums_carry_over_between_differently_partitioned_passes(spark):
    texts_df = spark.range(60).selectExpr("xxhash64(id % 30) AS text_id", "'' AS text")
    weights_df = spark.createDataFrame(
        [(6, 3, None)], "key BIGINT, weight INT, uses INT"
    )

    def extract_keys(batch):
        return np.arange(len(batch)), np.full(len(batch), 6)

    with Workspace(spark) as workspace:
        partial_sums = weighing.weigh_slices(
            workspace, texts_df, extract_keys, weights_df, 61
        )
        sums_df = weighing.weigh_texts(
            workspace,
            texts_df.repartition(3),
            extract_keys,
            weights_df,
            61,
            partial_sums,
        )
        assert [
            total for _, total in sums_df.groupBy("text_id").sum("weight").collect()
        ] == [12] * 30


def test_toxic_bigram_of_neutral_words_and_rare_toxic_word_both_raise_score(spark):
    rng = Random(12)
    vocabulary = [f"w{n}" for n in range(150)]

    def make_text(*phrases: str) -> str:
        return " ".join(
            f"{p} {' '.join(rng.choices(vocabulary, k=40))}" for p in ("", *phrases)
        )

    toxic = [make_text("mud pie", "zarg" * (n < 3)) for n in range(30)]
    non_toxic = [
        make_text("mud", "pie") if n < 100 else make_text("", "") for n in range(300)
    ]
    test_texts = [
        make_text("mud pie", ""),
        make_text("mud", "pie"),
        "w1 zarg w2",
        "w1 blip w2",
    ]
    scores_df = fit_toxicity_model(spark, toxic, non_toxic).score(
        make_documents_df(spark, list(enumerate(test_texts)))
    )
    adjacent, separated, rare, unknown = sorted(scores_df.collect())
    assert adjacent.score >= 0.3 > separated.score
    assert rare.margin > unknown.margin + 0.01


def test_duplicates_do_not_make_word_with_many_contexts_toxic(spark):
    distinct_texts = [
        " ".join(f"{k}w{n}" for k in range(30)) + " mud" for n in range(900)
    ]
    model = fit_toxicity_model(
        spark, distinct_texts + ["zarg mud zarg"] * 9000, distinct_texts
    )
    assert (
        model.score(make_documents_df(spark, [(1, "zarg mud " * 25)])).first().margin
        < 0.01
    )
