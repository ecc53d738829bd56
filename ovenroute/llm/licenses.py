"""Detect license statements in text using prioritized signature rules."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from importlib import resources
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenroute.llm.frames import select_ids_and_texts
from ovenroute.llm.tasks import map_batches
from ovenroute.llm.words import split_words

# Phrase-to-label mapping. These phrases are always reported, independently of the rules.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label for rules that only suppress other detections and are never reported.
NO_LICENSE = "none"

_SCHEMA = """
    doc_id BIGINT, n_words BIGINT, phrases ARRAY<STRUCT<label: STRING, start: BIGINT>>,
    detections ARRAY<STRUCT<label: STRING, start: BIGINT, end: BIGINT, confidence: DOUBLE>>
"""


@dataclass(frozen=True)
class Rule:
    """A regex ``pattern`` over single-spaced words, run only if a word starts with ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


class Detection(NamedTuple):
    rule: Rule
    start: int
    end: int


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, section = [], None
    for line in map(str.strip, text.splitlines()):
        if header_match := re.fullmatch(
            r"\[priority (\d+), confidence ([\d.]+)\]", line
        ):
            section = int(header_match[1]), float(header_match[2])
        elif section and (
            rule_match := re.fullmatch(r"([^#\s]+) +([^<]*)<([\w ]+)>(.*)", line)
        ):
            label, prefix, keyword, suffix = rule_match.groups()
            pattern = re.sub(
                r"~(\d+) ", r"(?:[^ ]+ ){0,\1}?", prefix + keyword + suffix
            )
            rules.append(Rule(label, keyword, pattern, *section))
        elif line and not line.startswith("#"):
            raise ValueError(f"not a rule with a <keyword> under a heading: {line}")
    return tuple(rules)


def standard_rules() -> tuple[Rule, ...]:
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan each document for license statements.

    Returns ``doc_id``, ``n_words``, the matched fixed ``phrases`` and the rule ``detections`` for
    each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Positions are zero-based word offsets, and ``end`` is exclusive. A single pass over the text
    finds the keywords, and only their rules are evaluated. A detection is suppressed by one that
    overlaps it with higher priority or contains it with equal priority; ties go to the earlier rule.

    Null or empty texts have zero words. Duplicate rows and rows with a null id are scanned as usual.
    """
    rules = standard_rules() if rules is None else tuple(rules)
    return map_batches(
        select_ids_and_texts(documents), partial(_scan_batch, rules), _SCHEMA
    )


class Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        self._gated = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            self._gated[f" {rule.keyword}"].append(rule_index)
        self._phrases = {f" {phrase} ": label for phrase, label in PHRASES.items()}
        self._keywords = ahocorasick.Automaton()
        for keyword in (*self._gated, *self._phrases):
            self._keywords.add_word(keyword, keyword)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int]], list[Detection]]:
        """Return the word count, phrase (label, offset) pairs and detections for UTF-8 ``text``."""
        words = split_words(text.lower())
        normalized = b" ".join([b"", *words, b""]).decode()
        hits = [
            (last + 1 - len(keyword), keyword)
            for last, keyword in self._keywords.iter(normalized)
        ]
        if not hits:
            return len(words), [], []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == 0x20
        )
        phrases = [
            (self._phrases[keyword], int(space_offsets.searchsorted(start)))
            for start, keyword in hits
            if keyword in self._phrases
        ]
        rule_indices = {
            i
            for keyword in {key for _, key in hits}
            for i in self._gated.get(keyword, ())
        }
        candidates = [
            Detection(
                self._rules[rule_index],
                *space_offsets.searchsorted(match.span()).tolist(),
            )
            for rule_index in sorted(rule_indices)
            for match in self._patterns[rule_index].finditer(normalized)
        ]
        detections = sorted(
            _suppress_overlaps(candidates, len(words)), key=lambda d: d.start
        )
        return (
            len(words),
            phrases,
            [d for d in detections if d.rule.label != NO_LICENSE],
        )


def _suppress_overlaps(
    detections: list[Detection], word_count: int
) -> Iterator[Detection]:
    """Yield the detections that are not suppressed, by descending priority and then length.

    For each word, tracks the priority and furthest end of the accepted detections covering it.
    """
    priorities, max_ends = np.full((2, word_count), -1)
    for detection in sorted(
        detections, key=lambda d: (-d.rule.priority, d.start - d.end)
    ):
        span = slice(detection.start, detection.end)
        if (
            priorities[span].max() <= detection.rule.priority
            and max_ends[detection.start] < detection.end
        ):
            priorities[span] = detection.rule.priority
            max_ends[span] = np.maximum(max_ends[span], detection.end)
            yield detection


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _scan_batch(rules: tuple[Rule, ...], batch: pa.RecordBatch) -> dict:
    texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
    word_counts, phrases, detections = zip(*map(_get_scanner(rules).scan, texts))
    return {
        "doc_id": batch["doc_id"],
        "n_words": word_counts,
        "phrases": phrases,
        "detections": [
            [
                (rule.label, start, end, rule.confidence)
                for rule, start, end in doc_detections
            ]
            for doc_detections in detections
        ],
    }
