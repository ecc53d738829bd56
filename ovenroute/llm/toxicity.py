"""Score toxicity by comparing Kneser-Ney bigram models of toxic and non-toxic text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.llm.bigrams import BigramModels
from ovenroute.llm.frames import attach, select_ids_and_texts
from ovenroute.llm.tasks import map_batches
from ovenroute.llm.words import ALPHANUMERIC, Words
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import Workspace, materialize, short_lived_shuffles

# Added to each word count, so a single word cannot give a very short text an extreme margin.
_PRIOR_WORDS = 50
_MARGIN_STEP = 0.002
_RIDGE = 1e-4
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier based on bigram log-likelihood ratios (toxic vs. non-toxic). A text's margin is
    its mean log ratio, which logistic calibration maps to a probability."""

    models: BigramModels
    slope: float
    intercept: float

    @classmethod
    def fit(cls, documents_df: DataFrame, labels_df: DataFrame) -> "ToxicityModel":
        """Train on the full text of every document whose ``toxic`` in ``labels_df`` is 0 or 1.

        The models retain every training word and bigram, and are stored in Spark tables until the
        application ends. Null labels and ids are ignored. If a document has several labels, the
        maximum is used. With a single class or empty input, every text gets the same score.
        """
        spark = documents_df.sparkSession
        with Workspace(spark, "zstd") as workspace, short_lived_shuffles(spark):
            doc_labels_df = summarise(
                labels_df.filter("toxic IN (0, 1)"), "doc_id", toxic="int(max(toxic))"
            )
            train_df, metrics = workspace.store_measuring(
                attach(
                    workspace,
                    select_ids_and_texts(documents_df),
                    doc_labels_df,
                    "doc_id",
                ),
                bytes="coalesce(sum(octet_length(text)), 0)",
            )
            models = BigramModels.learn(train_df, metrics["bytes"] // _BYTES_PER_WORD)
            bucket = F.expr(f"int(rint(margin / {_MARGIN_STEP}D))")
            histogram = (
                _compute_margins(workspace, models, train_df)
                .groupBy(bucket, "toxic")
                .count()
                .collect()
            )
        bucket, label, weight = np.array(sorted(histogram), np.float64).reshape(-1, 3).T
        return cls(models, *_calibrate(bucket * _MARGIN_STEP, label, weight))

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, full-text ``margin``, and toxicity ``score`` from 0 to 1.

        The score depends only on the text. Null or empty texts have margin 0. Duplicate rows and
        rows with a null id are scored like any other.
        """
        spark = documents_df.sparkSession
        with Workspace(spark) as workspace, short_lived_shuffles(spark):
            margins_df = materialize(
                _compute_margins(
                    workspace, self.models, select_ids_and_texts(documents_df)
                )
            )
        log_odds = F.col("margin") * self.slope + self.intercept
        return margins_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _compute_margins(
    workspace: Workspace, models: BigramModels, texts_df: DataFrame
) -> DataFrame:
    """Replace each row's ``text`` with its ``margin``."""
    keyed_df = texts_df.withColumn("text_id", F.xxhash64("doc_id", "text"))
    counts_df = map_batches(
        keyed_df, _count_batch_words, keyed_df.drop("text").schema.add("words", "long")
    )
    stored_df, metrics = workspace.store_measuring(
        counts_df, words="coalesce(sum(words), 0)"
    )
    log_ratios_df = models.log_ratios(
        workspace, keyed_df.select("text_id", "text"), metrics["words"]
    )
    lengths_df = summarise(stored_df, "text_id", length=f"sum(words + {_PRIOR_WORDS})")
    margins_df = lengths_df.join(
        log_ratios_df.hint("merge"), "text_id", "left"
    ).selectExpr("text_id", "coalesce(log_ratio, 0) / length AS margin")
    return attach(workspace, stored_df, margins_df, "text_id", "left").drop(
        "text_id", "words"
    )


def _count_batch_words(batch: pa.RecordBatch) -> dict:
    passthrough_columns = {
        name: batch[name] for name in batch.schema.names if name != "text"
    }
    return {
        **passthrough_columns,
        "words": Words.of(batch["text"], ALPHANUMERIC).counts,
    }


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed labels, using damped Newton steps."""
    n_toxic = weights @ labels
    n_non_toxic = weights @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = inputs @ coefs
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _RIDGE * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        gradient = inputs.T @ (weights * (probs - targets)) + _RIDGE * coefs
        hessian = (
            inputs.T * (weights * probs * (1 - probs))
        ) @ inputs + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - step / 4**damping for damping in range(6)), key=compute_loss
        )
    return float(coefs[0]), float(coefs[1])
