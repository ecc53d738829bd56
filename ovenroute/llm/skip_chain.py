"""A skip-chain conditional random field (Sutton and McCallum, 2004) for entity tagging.

Adjacent words are connected as in a linear-chain CRF. In addition, a skip edge connects each
mention of a capitalised or numeric word to its anchor: the highest-scoring mention of the same or a
similar word anywhere in the document. These edges create cycles, so marginals are approximated with
loopy belief propagation.

A logistic candidate filter (the gate) over the same features first excludes obvious non-entities,
which is nearly every word. The CRF covers the remaining words and any mentions linked to them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ovenroute.llm.pii_examples import Example
from ovenroute.llm.ragged import find_runs, segment_sums
from ovenroute.llm.word_features import WordFeatures

# Candidate filter log-odds: the prior for a word with unseen features, the threshold for inclusion
# in the CRF, and the threshold for anchoring skip edges.
_PRIOR_LOG_ODDS = -6.0
_CANDIDATE_THRESHOLD = -3.5
_ANCHOR_THRESHOLD = 1.5

_INFERENCE_ITERATIONS = 6
_TRAINING_STEPS = 80
_EASY_NEGATIVE_STRIDE = 16
_L2_PENALTY = 0.1

# Edge types: chain edge across a space, chain edge across punctuation, skip edge between mentions.
_SPACED, _PUNCTUATED, _SKIP = range(3)


@dataclass(frozen=True)
class Field:
    """A CRF graph: candidate ``words``, their ``features``, and edges from ``left`` to ``right``.

    ``ties`` holds the edge types. ``vouched`` flags high-confidence words: those that exceed the
    anchor threshold or have a skip edge to a word that does.
    """

    words: np.ndarray
    features: np.ndarray
    vouched: np.ndarray
    left: np.ndarray
    right: np.ndarray
    ties: np.ndarray

    @classmethod
    def of(
        cls, text: WordFeatures, vocabulary: np.ndarray, filter_weights: np.ndarray
    ) -> "Field":
        features = text.features(vocabulary)
        log_odds = _compute_log_odds(filter_weights, features)
        anchors, mentions = _build_skip_edges(text, log_odds)
        log_odds[mentions] = log_odds[anchors]
        candidates = np.flatnonzero(log_odds > _CANDIDATE_THRESHOLD)
        chain_left = np.flatnonzero(
            (np.diff(candidates) == 1) & ~text.begins_line[candidates[1:]]
        )
        chain_edge_types = np.where(
            text.gaps[candidates[chain_left + 1]], _PUNCTUATED, _SPACED
        )
        return cls(
            candidates,
            features[:, candidates],
            vouched=log_odds[candidates] > _ANCHOR_THRESHOLD,
            left=np.concatenate([chain_left, np.searchsorted(candidates, anchors)]),
            right=np.concatenate(
                [chain_left + 1, np.searchsorted(candidates, mentions)]
            ),
            ties=np.concatenate([chain_edge_types, np.full(len(mentions), _SKIP)]),
        )

    def marginals(self, weights: np.ndarray, potentials: np.ndarray):
        """Compute node and edge marginals with sum-product belief propagation."""
        unary = weights[self.features].sum(axis=0)
        factors = np.exp(potentials)[self.ties]
        messages_to_right, messages_to_left = np.zeros(
            (2, len(self.ties), weights.shape[1])
        )
        beliefs = unary
        for _ in range(_INFERENCE_ITERATIONS):
            from_left = _softmax(beliefs[self.left] - messages_to_left)
            from_right = _softmax(beliefs[self.right] - messages_to_right)
            messages_to_right = np.log(np.einsum("ta,tab->tb", from_left, factors))
            messages_to_left = np.log(np.einsum("tb,tab->ta", from_right, factors))
            incoming = _scatter_add_rows(self.right, messages_to_right, len(unary))
            beliefs = (
                unary
                + incoming
                + _scatter_add_rows(self.left, messages_to_left, len(unary))
            )
        pairwise = from_left[:, :, None] * factors * from_right[:, None, :]
        return _softmax(beliefs), pairwise / pairwise.sum(axis=(1, 2), keepdims=True)


@dataclass(frozen=True)
class SkipChainTagger:
    """A skip-chain CRF entity tagger. Label 0 is "no entity"; the others map to ``kinds``."""

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], kinds: Sequence[str]
    ) -> "SkipChainTagger":
        """Maximise conditional likelihood, using belief propagation marginals for the gradient."""
        text = WordFeatures(pa.array([text for text, _ in examples], pa.string()))
        labels = np.zeros(len(text.gaps), np.int64)
        for text_index, (content, spans) in enumerate(examples):
            for kind, start, end in spans:
                labels[text.words_within(text_index, content, start, end)] = (
                    kinds.index(kind) + 1
                )
        vocabulary = text.common_words()
        n_features = text.feature_count(vocabulary)
        filter_weights = _fit_candidate_filter(text, vocabulary, labels > 0)
        crf = Field.of(text, vocabulary, filter_weights)
        weights, potentials = _fit_crf(
            crf, np.eye(len(kinds) + 1)[labels[crf.words]], n_features
        )
        return cls(tuple(kinds), vocabulary, filter_weights, weights, potentials)

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return (text index, entity type, start, end) for each entity in ``texts``.

        Entities are far rarer in a real corpus than in the training examples, so each span must
        contain at least one high-confidence word.
        """
        text = WordFeatures(texts)
        crf = Field.of(text, self.vocabulary, self.gate)
        labels = crf.marginals(self.weights, self.potentials)[0].argmax(axis=1)
        words, is_confident, labels = (
            x[labels > 0] for x in (crf.words, crf.vouched, labels)
        )
        line_ids = np.cumsum(text.begins_line[words])
        run_starts, lengths = find_runs(labels, words - np.arange(len(words)), line_ids)
        has_confident_word = segment_sums(is_confident, lengths) > 0
        run_starts, lengths = (
            run_starts[has_confident_word],
            lengths[has_confident_word],
        )
        text_indices, starts, ends = text.locate(
            words[run_starts], words[run_starts + lengths - 1]
        )
        return zip(
            text_indices,
            (self.kinds[label - 1] for label in labels[run_starts]),
            starts,
            ends,
        )


def _build_skip_edges(
    text: WordFeatures, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return skip edges as (anchors, mentions), with one edge per mention rather than per pair."""
    mentions, similarity_keys = text.mentions()
    order = np.lexsort((-log_odds[mentions], similarity_keys))
    mentions, (starts, lengths) = mentions[order], find_runs(similarity_keys[order])
    anchors = np.repeat(mentions[starts], lengths)
    has_edge = (log_odds[anchors] > _ANCHOR_THRESHOLD) & (anchors != mentions)
    return anchors[has_edge], mentions[has_edge]


def _fit_candidate_filter(
    text: WordFeatures, vocabulary: np.ndarray, is_entity: np.ndarray
) -> np.ndarray:
    """Fit the filter in two passes. The first mines hard negatives and finds weak mentions that
    skip edges already cover, so the second need not learn to predict those without evidence.
    """
    features = text.features(vocabulary)
    n_features = text.feature_count(vocabulary)

    def fit(mask: np.ndarray) -> np.ndarray:
        train_features = np.ascontiguousarray(features[:, mask], np.intp)
        targets = is_entity[mask]

        def compute_gradients(weights: np.ndarray) -> list[np.ndarray]:
            errors = (
                1 / (1 + np.exp(-_compute_log_odds(weights, train_features))) - targets
            )
            return [sum(np.bincount(row, errors, n_features) for row in train_features)]

        return _run_adagrad(compute_gradients, [np.zeros(n_features)])[0].astype(
            np.float32
        )

    train_mask = is_entity | (np.arange(len(is_entity)) % _EASY_NEGATIVE_STRIDE == 0)
    log_odds = _compute_log_odds(fit(train_mask), features)
    train_mask |= log_odds > _CANDIDATE_THRESHOLD
    _, mentions = _build_skip_edges(text, np.where(is_entity, log_odds, -np.inf))
    train_mask[
        mentions[is_entity[mentions] & (log_odds[mentions] < _ANCHOR_THRESHOLD)]
    ] = False
    return fit(train_mask)


def _compute_log_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(weights[row] for row in features) + _PRIOR_LOG_ODDS


def _fit_crf(crf: Field, targets: np.ndarray, n_features: int) -> list[np.ndarray]:
    n_labels = targets.shape[1]
    edge_targets = targets[crf.left, :, None] * targets[crf.right, None, :]

    def compute_gradients(
        weights: np.ndarray, potentials: np.ndarray
    ) -> list[np.ndarray]:
        node_probs, edge_probs = crf.marginals(weights, potentials)
        edge_grad = _scatter_add_rows(
            crf.ties,
            (edge_probs - edge_targets).reshape(-1, n_labels**2),
            len(potentials),
        )
        weight_grad = sum(
            _scatter_add_rows(row, node_probs - targets, n_features)
            for row in crf.features
        )
        return [weight_grad, edge_grad.reshape(potentials.shape)]

    return _run_adagrad(
        compute_gradients,
        [np.zeros((n_features, n_labels)), np.zeros((_SKIP + 1, n_labels, n_labels))],
    )


def _run_adagrad(
    gradient_fn: Callable, parameters: list[np.ndarray]
) -> list[np.ndarray]:
    """Optimise ``parameters`` in place using AdaGrad with momentum and L2 regularisation."""
    accumulators, velocities = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for _ in range(_TRAINING_STEPS):
        grads = gradient_fn(*parameters)
        for param, grad, accumulator, velocity in zip(
            parameters, grads, accumulators, velocities
        ):
            grad = grad + _L2_PENALTY * param
            accumulator += grad**2
            velocity[:] = 0.85 * velocity + grad / np.sqrt(accumulator + 1)
            param -= 0.4 * velocity
    return parameters


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, column, size) for column in rows.T], axis=1)
