"""Tests for PII detection: patterns against reference regexes, and the tagger on held-out data.

All names, addresses, numbers and secrets here are synthetic.
"""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ovenroute.llm import pii, queries
from ovenroute.llm.pii_examples import KINDS, generate_annotated_examples
from ovenroute.llm.pii_patterns import find_pattern_spans
from ovenroute.llm.skip_chain import Field, SkipChainTagger
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

PASSAGES = [
    ". ".join(generate_text(Random(9 * n + k), 12).capitalize() for k in range(9))
    for n in range(1700)
]


@pytest.fixture(scope="module")
def tagger() -> SkipChainTagger:
    return SkipChainTagger.fit(
        generate_annotated_examples(PASSAGES[:1500], 1500), KINDS
    )


def tag_texts(tagger: SkipChainTagger, *texts: str) -> list[tuple]:
    return [
        (n, kind, texts[n][start:end])
        for n, kind, start, end in tagger.tag(pa.array(texts))
    ]


def reference_pii_spans(text: str) -> list[tuple]:
    def reverse_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + n % 2)) for n, digit in enumerate(reverse_digits(match))
        )
        return (
            16 <= len(reverse_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(reverse_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a_@.+-( 1é٣",
    "a@b.c",
    "0255.",
    "256.",
    "1.2.3",
    "+1 555 ",
    "4242",
    "4242 " * 4,
]


@settings(deadline=None, database=None, max_examples=1000, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_pii_spans(text)


def test_patterns_scan_long_character_runs_in_linear_time():
    assert not list(
        find_pattern_spans("a" * 10**6 + "@ " + "1" * 10**6 + " 1.1.1." + "9" * 10**5)
    )


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 3))
    potentials = rng.normal(size=(3, 3, 3))
    left, right, edge_types = np.array([[0, 1, 0], [1, 2, 3], [0, 1, 2]])
    field = Field(
        np.arange(4), np.arange(4)[None], np.ones(4, bool), left, right, edge_types
    )
    expected = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        scores = [
            *weights[range(4), labels],
            *potentials[edge_types, labels[left], labels[right]],
        ]
        expected[range(4), labels] += np.exp(sum(scores))
    assert field.marginals(weights, potentials)[0] == pytest.approx(
        expected / expected[0].sum()
    )


def test_tagger_detects_held_out_entities_and_ignores_clean_text(tagger):
    examples = generate_annotated_examples(PASSAGES[1500:], 200, seed=1)
    predicted = set(tagger.tag(pa.array([text for text, _ in examples])))
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    assert tag_texts(tagger, *PASSAGES[1500:]) == []


def test_label_propagates_to_other_mentions_only_within_document(tagger):
    text_without_cue = (
        f"{PASSAGES[1600] * 50}.\nOkonkwo left with Okonkwos. Lisbon was wet."
    )
    assert tag_texts(
        tagger, f"😀 We met Dr. Okonkwo in Lisbon. {text_without_cue}", text_without_cue
    ) == [
        (0, "name", "Okonkwo"),
        (0, "name", "Okonkwo"),
        (0, "name", "Okonkwos"),
    ]


@pytest.mark.parametrize(
    "kind, value",
    [
        ("address", "41 Quillmore Road"),
        ("address", "Calle Brezalta 7"),
        ("name", "Laura Vendrick"),
        ("id", "900-12-3456"),
        ("secret", "Q7XK2M9RT4WB8ZP3LD6N"),
        (None, "2019-04-17"),
        (None, "Sale Sale Sale Sale Sale"),
    ],
)
def test_tagger_detects_distinctive_formats_without_context_and_ignores_lookalikes(
    tagger, kind, value
):
    text = f"{PASSAGES[1601]} of {value} the {PASSAGES[1602].lower()}"
    assert tag_texts(tagger, text) == ([(0, kind, value)] if kind else [])


def test_edge_case_rows_have_no_spans(spark, tagger):
    result = pii.find_personal_data(
        make_documents_df(spark, make_edge_case_rows()), tagger
    ).collect()
    assert [row.spans for row in result] == [[]] * len(make_edge_case_rows())


def test_query_orders_spans_by_kind_then_start(spark, tmp_path):
    text = "😀 +1 555 010 0199, password=k9x2m4q7w1 at 10.0.0.1 or a@example.org"
    rows = [(-1, text), *enumerate(PASSAGES[:300])]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "email:54:67,ip:42:50,phone:2:17"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    actual = queries.personal_data(spark, str(tmp_path)).filter("doc_id < 0").first()
    assert actual == (-1, 1, 1, 0, 1, digest, f"{pattern_spans},secret:28:38")
