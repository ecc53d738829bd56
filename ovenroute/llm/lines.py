"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.editing import pairs_within_edits
from ovenroute.llm.frames import attach, select_ids_and_texts, let, deduplicate_by_key
from ovenroute.llm.linking import (
    BLOCK_BYTES,
    SimilarityPredicate,
    link_in_bulk,
    find_similar_groups,
)
from ovenroute.llm.ragged import (
    from_binary,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    segment_sums,
    to_binary,
)
from ovenroute.llm.shared_keys import shared_keys
from ovenroute.llm.simhash import MAX_WEIGHT, compute_narrow_blocks, compute_simhashes
from ovenroute.llm.tasks import map_batches
from ovenroute.llm.words import ALPHANUMERIC, Words, compute_digests, split_words
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import Workspace, materialize, short_lived_shuffles

# Target false negative rate for pairs right at the threshold; sets the number of narrow blocks.
_TARGET_MISS_RATE = 0.005
_FINGERPRINTS_PER_STEP = 2048

_REWRITE_SQL = let(
    r"""named_struct(
        'text', array_join(transform(staying, place -> lines[place]), '\n'),
        'n_lines', CAST(coalesce(array_size(lines), 0) AS BIGINT),
        'n_removed', CAST(coalesce(array_size(lines) - array_size(staying), 0) AS BIGINT)
    )""",
    lines=r"split(whole.text, '\n')",
    firsts="coalesce(kept, array())",
    wordless=r"""filter(
        array_except(sequence(0, array_size(lines) - 1), firsts),
        place -> lines[place] NOT RLIKE r'[0-9A-Za-z\x{80}-\x{10FFFF}]'
    )""",
    staying="sort_array(concat(firsts, wordless))",
)


def dedup_lines(
    documents: DataFrame,
    similarity: float = 0.8,
    blocks: int = 12,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns one row per document: ``doc_id``, the deduplicated ``text``, the original ``n_lines``
    and ``n_removed``.

    Lines are normalized to lowercase words without ASCII punctuation. Each normalized form gets a
    SimHash of ``blocks`` 32-bit blocks, so fingerprints at a Hamming distance below ``blocks``
    share a block. Narrow blocks are appended, their number depending on ``similarity``. Two forms
    are linked if they share a block and their edit distance is at most (1 - ``similarity``) times
    the longer length. Blocks are computed from whole words, so lines with small changes in most
    words may be missed. Among lines with equal or connected forms, the first by ``doc_id`` and line
    index is kept. There is no limit on line length.

    Lines with no words are always kept. Null text stays null, and a text that loses all its lines
    becomes empty. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the greatest text. Empty input produces empty output.
    """
    rewritten = _rewrite_documents(
        select_ids_and_texts(documents), similarity, blocks, block_bytes
    )
    return rewritten.select("whole.doc_id", "text", "n_lines", "n_removed")


def drop_duplicate_lines(
    documents: DataFrame, similarity: float = 0.8, blocks: int = 12
) -> DataFrame:
    """Replace ``text`` with the result of :func:`dedup_lines`, preserving all other columns."""
    rewritten = _rewrite_documents(documents, similarity, blocks, BLOCK_BYTES)
    updated = F.col("whole").withField("text", F.col("text"))
    return rewritten.select(updated.alias("whole")).select("whole.*")


def line_form(line: str) -> str:
    """Return the normalized form used for comparison. ``line`` must already be lowercase."""
    return b" ".join(split_words(line.encode())).decode()


def narrow_block_count(similarity: float) -> int:
    """Return the number of narrow blocks needed to match word substitutions at ``similarity``.

    Spaces and some letters survive a substitution, so the fraction of changed words can be a third
    higher than that of changed characters. A block matches if all its features, about four, are
    shared words. This cannot tell lines sharing fewer than half their words from unrelated lines.
    """
    changed_fraction = min(4 / 3 * (1 - similarity), 0.5)
    match_probability = ((1 - changed_fraction) / (1 + changed_fraction)) ** 4
    return (
        ceil(log(_TARGET_MISS_RATE) / log(1 - match_probability))
        if changed_fraction
        else 0
    )


def fingerprint_lines(blocks: int, batch: pa.RecordBatch, narrow: int = 0) -> dict:
    """Fingerprint every line that contains at least one word.

    Returns each line's ``doc_id``, index (``place``) and ``bytes``, along with the ``digest``,
    ``simhash`` and character length (``size``) of its normalized form.

    The features are a line's distinct words. Longer words get more weight because they are rarer
    and contribute more to the edit distance. The ``narrow`` blocks follow the regular blocks.
    """
    split = pc.split_pattern(pc.utf8_lower(batch["text"].fill_null("")), "\n")
    line_counts = split.value_lengths().to_numpy()
    lines = split.flatten()
    words = Words.of(lines, ALPHANUMERIC)
    nonempty_indices = np.flatnonzero(words.counts)
    hashes = words.hashes()
    counts = words.counts[nonempty_indices]
    lengths = words.ends - words.starts

    # Pack line index, 32 hash bits and weight into one integer so a plain sort finds duplicates.
    weights = np.minimum(lengths, MAX_WEIGHT)
    packed = np.sort(
        parent_indices(counts) << 36 | (hashes.view(np.int64) & 0xFFFFFFFF0) | weights
    )
    packed = packed[find_runs(packed)[0]]
    features = mix64(packed & 0xFFFFFFFFF)
    simhash_args = features, packed & 0xF, np.bincount(packed >> 36)
    fingerprints = np.hstack(
        [
            compute_simhashes(*simhash_args, blocks),
            compute_narrow_blocks(*simhash_args, narrow),
        ]
    )

    # Multi-byte characters are always part of a word.
    line_bytes = pc.binary_length(lines).to_numpy()[nonempty_indices]
    continuation_bytes = line_bytes - pc.utf8_length(lines).to_numpy()[nonempty_indices]
    return {
        "doc_id": batch["doc_id"].take(parent_indices(line_counts)[nonempty_indices]),
        "place": concat_ranges(0, line_counts)[nonempty_indices],
        "digest": compute_digests(hashes, counts),
        "simhash": to_binary(
            fingerprints.ravel(), np.full(len(nonempty_indices), blocks + narrow)
        ),
        "bytes": line_bytes,
        "size": segment_sums(lengths, counts) + counts - 1 - continuation_bytes,
    }


def _rewrite_documents(
    documents: DataFrame, similarity: float, blocks: int, block_bytes: int
) -> DataFrame:
    """Return each original row as the struct ``whole``, with its new text and line counts."""
    if blocks < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "blocks must be positive, and similarity above 0 and at most 1"
        )
    documents = deduplicate_by_key(documents, "doc_id", "text")
    min_similarity = Fraction(similarity).limit_denominator(10**6)
    with Workspace(documents.sparkSession) as work, short_lived_shuffles(
        documents.sparkSession
    ):
        first_lines = _find_first_lines(
            work, select_ids_and_texts(documents), min_similarity, blocks, block_bytes
        )
        retained_lines = materialize(
            summarise(first_lines, "doc_id", kept="collect_list(place)")
        )
    rows = documents.selectExpr("doc_id", "struct(*) AS whole")
    joined = rows.join(retained_lines.hint("shuffle_hash"), "doc_id", "left")
    return joined.selectExpr("whole", f"inline(array({_REWRITE_SQL}))")


def _find_first_lines(
    work: Workspace,
    texts: DataFrame,
    similarity: Fraction,
    blocks: int,
    block_bytes: int,
) -> DataFrame:
    """Return the ``doc_id`` and index (``place``) of the first line in each connected component."""
    narrow = narrow_block_count(float(similarity))
    fingerprint = partial(fingerprint_lines, blocks, narrow=narrow)
    schema = (
        "doc_id BIGINT, place INT, digest BINARY, simhash BINARY, bytes INT, size INT"
    )
    lines = map_batches(texts, fingerprint, schema)
    forms, metrics = work.store_measuring(
        summarise(
            lines, "digest", first="min(struct(doc_id, place, simhash, bytes, size))"
        ).select(F.monotonically_increasing_id().alias("id"), "first.*"),
        forms="count(*)",
    )
    key_count = (blocks + narrow) * metrics["forms"]
    shared = shared_keys(forms.select("id", "simhash"), _block_keys, key_count)
    max_match_size_sql = (
        f"size * {similarity.denominator}L DIV {max(similarity.numerator, 1)}"
    )
    postings = (
        shared.join(forms.select("id", "bytes", "size").hint("shuffle_hash"), "id")
        .selectExpr(
            "id", "bucket", "bytes", "size", f"{max_match_size_sql} AS largest_partner"
        )
        .distinct()
    )
    fetch_contents = partial(_fetch_line_contents, work, texts, forms)
    link_tiles = partial(link_in_bulk, partial(_make_similarity_predicate, similarity))
    groups = find_similar_groups(
        work, postings, fetch_contents, link_tiles, block_bytes
    )

    labeled = attach(work, forms.select("id", "doc_id", "place"), groups, "id", "left")
    linked = labeled.filter("component IS NOT NULL")
    first_lines = summarise(
        linked, "component", first="min(struct(doc_id, place))"
    ).select("first.*")
    return (
        labeled.filter("component IS NULL").select("doc_id", "place").union(first_lines)
    )


def _block_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    blocks, counts = from_binary(batch["simhash"], np.uint32)
    return mix64(concat_ranges(1, counts) << 32 | blocks), counts


def _fetch_line_contents(
    work: Workspace, texts: DataFrame, forms: DataFrame, ids: DataFrame
) -> DataFrame:
    """Fetch the normalized ``form`` and ``simhash`` for each id from its first occurrence."""
    selected_forms = work.store(
        attach(work, forms.drop("bytes", "size"), ids, "id", "semi")
    )
    positions_by_doc = summarise(
        selected_forms, "doc_id", wanted="collect_list(struct(id, place))"
    )
    extract_lines_sql = let(
        "transform(wanted, form -> struct(form.id AS id, lines[form.place] AS text))",
        lines=r"split(text, '\n')",
    )
    lines = attach(work, texts, positions_by_doc, "doc_id").selectExpr(
        f"inline({extract_lines_sql})"
    )
    normalized = map_batches(lines, _extract_normalized_lines, "id BIGINT, form STRING")
    return normalized.join(
        selected_forms.select("id", "simhash").hint("shuffle_hash"), "id"
    )


def _extract_normalized_lines(lines: pa.RecordBatch) -> dict:
    forms = [line_form(line) for line in pc.utf8_lower(lines["text"]).to_pylist()]
    return {"id": lines["id"], "form": forms}


def _make_similarity_predicate(
    similarity: Fraction, items: pa.RecordBatch
) -> SimilarityPredicate:
    """Build a predicate for pairs that share a block and are within the edit distance limit."""
    forms = items["form"].to_pylist()
    lengths = np.fromiter(map(len, forms), np.int64, len(forms))
    blocks = from_binary(items["simhash"], np.uint32)[0].reshape(len(forms), -1)
    tolerance = 1 - similarity

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = (
            np.maximum(lengths[left], lengths[right])
            * tolerance.numerator
            // tolerance.denominator
        )
        is_similar = abs(lengths[left] - lengths[right]) <= max_edits
        candidates = np.flatnonzero(is_similar)
        for pairs in np.array_split(
            candidates, len(candidates) // _FINGERPRINTS_PER_STEP + 1
        ):
            is_similar[pairs] = (blocks[left[pairs]] == blocks[right[pairs]]).any(
                axis=1
            )
        pairs = np.flatnonzero(is_similar)
        is_similar[pairs] = pairs_within_edits(
            forms, left[pairs], right[pairs], max_edits[pairs]
        )
        return is_similar

    return are_similar
