"""Language identification: the family first, then duels between its languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.llm.linear import fit_svm, sigmoid, with_bias
from latencylens.llm.texts import gram_profile, held_out, sample_features, share_of_rows, utf8_values

#: Language families; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "sl", "pl", "cs", "sk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "mr", "ne", "bn", "pa", "gu", "ur"),
}
#: Rows that the classifiers learn from, shared equally by the languages.
SAMPLE_ROWS = 6_000
UNKNOWN = "und"
SIZE = 1024

#: Letters count in lower case, bytes of non-ASCII characters as they are, all else as space.
_LETTERS = np.array([b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def letter_profiles(column: pa.Array) -> np.ndarray:
    """One row of letter trigram counts per text."""
    rows = [gram_profile(text, _LETTERS, SIZE) for text in utf8_values(column)]
    return np.stack(rows) if rows else np.zeros((0, SIZE), dtype=np.float32)


@dataclass
class LanguageModel:
    """One weight column per family, and one per pair of languages within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    duels: dict[tuple[str, str], np.ndarray]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each profile."""
        names = np.full(len(rows), UNKNOWN, dtype=object)
        score = np.zeros(len(rows))
        if not self.families or not len(rows):
            return names, score
        rows = with_bias(rows)
        margins = rows @ self.family_weights
        family = margins.argmax(axis=1)
        sure = sigmoid(4 * margins.max(axis=1)) if len(self.families) > 1 else np.ones(len(rows))
        for k, languages in enumerate(self.families):
            at = np.flatnonzero(family == k)
            wins = np.zeros((len(at), len(languages)))
            worst = np.ones((len(at), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                chance = sigmoid(4 * (rows[at] @ self.duels[languages[a], languages[b]]))
                for side, p in ((a, chance), (b, 1 - chance)):
                    wins[:, side] += (p > 0.5) + 1e-3 * p
                    worst[:, side] = np.minimum(worst[:, side], p)
            best = wins.argmax(axis=1)
            names[at] = np.array(languages, dtype=object)[best]
            score[at] = sure[at] * worst[np.arange(len(at)), best]
        return names, score


def fit(labels: list[str], rows: np.ndarray) -> LanguageModel:
    """Fit on profiles and their languages."""
    names = np.array(labels, dtype=object)
    family_of = {name: family for family, members in FAMILIES.items() for name in members}
    grouped: dict[str, list[str]] = {}
    for name in sorted(set(labels)):
        grouped.setdefault(family_of.get(name, name), []).append(name)
    families = list(grouped.values())
    if not families:
        return LanguageModel([], np.zeros((rows.shape[1] + 1, 0)), {})
    weights = [fit_svm(rows, np.isin(names, members)) for members in families]
    duels = {}
    for members in families:
        for a, b in combinations(members, 2):
            pair = np.isin(names, [a, b])
            duels[a, b] = fit_svm(rows[pair], names[pair] == a)
    return LanguageModel(families, np.stack(weights, axis=1), duels)


def learn_languages(documents: DataFrame, id_col: str, text_col: str, lang_col: str, sample_rows: int) -> LanguageModel:
    """Fit on a sample of about ``sample_rows`` labelled rows outside the held-out quarter."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & ~held_out(F.col("id"))
    )
    # one row per language; the model itself holds more than that
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit([], np.zeros((0, SIZE), dtype=np.float32))
    quota = max(1, sample_rows // len(counts))
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, quota / n))])
    sample = rows.where(share_of_rows(shares[F.col("lang")], F.col("id"), F.col("text"))).where(F.col("text").rlike(r"\p{L}"))
    return fit(*sample_features(sample.select("lang", "text"), "lang", letter_profiles))


def identify_languages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The language of every text, one row per document.

    A linear support vector machine per family picks the family from the text's byte
    trigrams; inside it every pair of languages has its own machine and the language that
    wins most duels is taken.  They learn from at most about ``sample_rows`` rows with a
    language, none of them held out (a quarter by a checksum of the id).  Whole texts count.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    no row has a language.  Repeated rows are predicted alike; a null id is never held out.

    Returns id, held_out, lang_pred and score (0 to 1).
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(learn_languages(documents, id_col, text_col, lang_col, sample_rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.value.predict(letter_profiles(batch.column(3)))
            written = batch.column(2).to_numpy(zero_copy_only=False)
            names[~written], score[~written] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                ["id", "held_out", "lang_pred", "score"],
            )

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.select(
            F.col(id_col).alias("id"),
            held_out(F.col(id_col)).alias("held_out"),
            F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("written"),
            F.col(text_col).alias("text"),
        )
        .mapInArrow(scan, f"id {kind}, held_out boolean, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )
