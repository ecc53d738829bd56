"""Small test corpora. All texts, PII and malformed rows here are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ko ri ten mul sa ve lon di pra é gu zo nei cha ßa".split()
_STOP_WORDS = "the of and to in".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size count ids words lines kept whole copies digest score spans weight rows".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  WORDS\n\nsame\nsame\n",
    "Émile İz 😀 naïve space   x\u0085y é ́",
    "it's 12345 <|endoftext|> isn't.\n\n ￿ \x00 end  ",
]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10**12) -> list[tuple]:
    """Return (id, text) rows with edge-case texts, a very long text, a duplicate and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(Random(0), 30_000)], first_id)
    )
    return [*rows, (-7, "twice over"), (-7, "twice over"), (None, "without an id")]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
