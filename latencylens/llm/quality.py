"""Quality classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.llm.linear import fit_svm, sigmoid, with_bias
from latencylens.llm.texts import gram_profile, held_out, sample_features, share_of_rows, utf8_values, word_lists

#: Rows of each kind, trusted and unlabelled, that the classifier learns from.
SAMPLE_ROWS = 6_000
#: A text with at least this score is predicted to be good.
THRESHOLD = 0.7
SIZE = 512

#: What a byte counts as: the shape of a text tells its quality, not its words.
_SHAPE = np.array(
    [
        ord("a") if 97 <= b <= 122 or b >= 0x80 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
        for b in range(256)
    ],
    np.uint8,
)


def repeated_words(text: bytes) -> float:
    """Share of a text's words that equal the word before them."""
    words = same = 0
    for part in word_lists(text):
        words += len(part)
        same += sum(map(eq, part, part[1:]))
    return same / max(1, words)


def shape_features(column: pa.Array) -> np.ndarray:
    """One row per text: trigrams of its character classes, and how it repeats words."""
    rows = [np.append(gram_profile(t, _SHAPE, SIZE), np.float32(repeated_words(t))) for t in utf8_values(column)]
    return np.stack(rows) if rows else np.zeros((0, SIZE + 1), dtype=np.float32)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled rows, without any labelled negatives.

    A model tells the two samples apart; each half is scored by the model of the other.
    Above any score there are at least as many unlabelled rows as the positives among them,
    so the share above it over that of the positives bounds the prior.  The lowest bound
    counts, where enough positives are left to trust it.  Too few rows give 1.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 1.0
    rows = np.vstack([positive, unlabelled])
    trusted = np.arange(len(rows)) < len(positive)
    half = np.concatenate([np.arange(len(positive)), np.arange(len(unlabelled))]) % 2 == 0
    bounds = []
    for part in (half, ~half):
        scores = with_bias(rows[~part]) @ fit_svm(rows[part], trusted[part])
        good, web = np.sort(scores[trusted[~part]]), np.sort(scores[~trusted[~part]])
        above = 1 - np.arange(len(good)) / len(good)
        all_above = 1 - np.searchsorted(web, good) / len(web)
        # what the shares of two samples may be off by, with a chance of one in ten
        doubt = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(web))
        best = np.argmin((all_above + doubt) / above)
        bounds.append(all_above[best] / above[best])
    return float(min(1.0, np.mean(bounds)))


def fit_from_positives(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-5, rounds: int = 500, rate: float = 0.2
) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative unbiased risk.

    With p the share of positives (``prior``), the risk of taking negatives for positives is
    that of all unlabelled rows less p times that of the positives.  On a sample this
    difference can fall below zero, where the model only overfits; then the step goes the
    other way until it is back above.
    """
    p, u = with_bias(positive), with_bias(unlabelled)
    weights = np.zeros(p.shape[1], dtype=np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        at_p, at_u = p @ weights, u @ weights
        negatives = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        good = -prior * (sigmoid(-at_p) @ p) / len(p)
        bad = sigmoid(at_u) @ u / len(u) - prior * (sigmoid(at_p) @ p) / len(p)
        slope = good + bad + penalty * weights if negatives >= 0 else -bad
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= np.float32(rate) * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + np.float32(1e-8))
    return weights


def learn_quality(
    documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample_rows: int
) -> np.ndarray | float:
    """Weights of the classifier, or one score for all texts if a kind of rows is missing."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & F.col("id").isNotNull() & ~held_out(F.col("id"))
    )
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    trusted, judged = known.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if not trusted:
        return 0.5
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(~held_out(F.col("id")))
    total = rows.agg(F.count("*")).first()[0]
    good = known.where((F.col("label") == 1) & share_of_rows(min(1.0, sample_rows / trusted), F.col("id")))
    # at most about sample_rows ids, so they can go to the texts
    good = rows.join(F.broadcast(good.select("id")), "id", "left_semi")
    web = rows.where(share_of_rows(min(1.0, sample_rows / max(1, total)), F.lit("web"), F.col("id"), F.col("text")))
    sample = good.select(F.lit(True).alias("trusted"), "text").union(web.select(F.lit(False), "text"))
    kinds, data = sample_features(sample, "trusted", shape_features)
    kinds = np.array(kinds, dtype=bool)
    if kinds.all() or not kinds.any():
        return trusted / judged
    prior = trusted / judged if trusted < judged else estimate_prior(data[kinds], data[~kinds])
    return fit_from_positives(data[kinds], data[~kinds], prior) if prior < 1 else 1.0


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """How likely each text is good, one row per document.

    Learns from texts labelled good (``labels`` with value 1) against unlabelled texts,
    at most about ``sample_rows`` of each and none held out (a quarter by a checksum of the
    id).  Labels of the other kind only serve to estimate the share of good texts; without
    any, it is estimated from the texts themselves.

    Null and empty texts get the score of a text without any trait.  Without good labels
    all score 0.5; if no text can be told from the good ones, all score 1.  Repeated rows score alike; a null id
    is never held out and has no label; an id labelled twice counts with its higher label.

    Returns id, held_out, score (0 to 1) and predicted (1 from a score of 0.7).
    """
    model = documents.sparkSession.sparkContext.broadcast(
        learn_quality(documents, labels, id_col, text_col, label_col, sample_rows)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if isinstance(model.value, float):
                score = np.full(len(batch), model.value)
            else:
                score = sigmoid(with_bias(shape_features(batch.column(2))) @ model.value).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score, pa.float64()), pa.array(score >= THRESHOLD).cast(pa.int32())],
                ["id", "held_out", "score", "predicted"],
            )

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.select(F.col(id_col).alias("id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).alias("text"))
        .mapInArrow(scan, f"id {kind}, held_out boolean, score double, predicted int")
        .withColumnRenamed("id", id_col)
    )
