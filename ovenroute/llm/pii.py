"""PII detection using regex patterns for structured values and a skip-chain tagger for the rest."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ovenroute.llm import pii_examples, pii_patterns
from ovenroute.llm.frames import bounded_sample, select_ids_and_texts
from ovenroute.llm.skip_chain import SkipChainTagger
from ovenroute.llm.tasks import map_batches

_SCHEMA = "doc_id BIGINT, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


def train_tagger(
    documents: DataFrame, num_examples: int = 2000, max_chars: int = 1500
) -> SkipChainTagger:
    """Train a tagger for names, addresses, secrets and id numbers, adapted to this corpus.

    Generates ``num_examples`` synthetic examples, each from up to ``max_chars`` characters of a
    sampled document. If real annotations are available, call ``SkipChainTagger.fit`` instead.
    """
    passages = select_ids_and_texts(documents).selectExpr(
        "doc_id", f"left(coalesce(text, ''), {max_chars:d}) AS passage"
    )
    sample = bounded_sample(
        passages, documents.count(), num_examples, "doc_id, passage"
    )
    examples = pii_examples.generate_annotated_examples(
        sample["passage"].to_pylist(), num_examples
    )
    return SkipChainTagger.fit(examples, pii_examples.KINDS)


def find_personal_data(documents: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    by kind (email, ip, card, phone, then the tagger's kinds), then by start. All pattern matches
    are kept, and tagger spans that overlap them are dropped. No shuffle is required.

    Null or empty text has no spans. Duplicate rows and rows with a null id are also scanned.
    """
    return map_batches(
        select_ids_and_texts(documents), partial(find_in_batch, tagger), _SCHEMA
    )


def find_in_batch(tagger: SkipChainTagger, batch: pa.RecordBatch) -> dict:
    texts = batch["text"].fill_null("")
    spans, masks = [[] for _ in range(len(texts))], {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, pii_patterns.PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        spans[row], masks[row] = list(pii_patterns.find_pattern_spans(text)), np.zeros(
            len(text), bool
        )
        for _, start, end in spans[row]:
            masks[row][start:end] = True
    entities = sorted(
        tagger.tag(texts), key=lambda entity: tagger.kinds.index(entity[1])
    )
    for row, kind, start, end in entities:
        if row not in masks or not masks[row][start:end].any():
            spans[row].append((kind, start, end))
    return {"doc_id": batch["doc_id"], "spans": spans}
