"""Toxicity scoring with a model trained on confirmed toxic examples and unlabelled text.

Each word expands into terms: the word itself and its stems, which let the model generalise to other word forms. A
term's feature value (``amount``) saturates with the number of distinct words that produce it, and is computed the same
way in feature selection, training and scoring. Weak stems therefore cannot accumulate in a long text, and because
weights are non-negative, benign text cannot mask toxic content.
"""

import math
import re
import warnings
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.llm.buffers import iter_text_chunks
from fairweather.llm.positive_unlabelled import (
    Examples,
    estimate_prior,
    fit_weights,
    sigmoid,
)
from fairweather.llm.rows import bounded_sample
from fairweather.operators.arrays import as_numpy, rebatch_as_tables
from fairweather.operators.columns import derive_columns
from fairweather.sources.scratch import materialized

_WORD = re.compile(r"\w+")
_SHORTEST_STEM, _LONGEST_STEM = 4, 8

# BM25 term frequency saturation parameter k: n words give a feature value of n(k + 1) / (n + k).
_SATURATION = 4

# Minimum likelihood-ratio statistic for a term overrepresented in the toxic examples to become a candidate feature.
# This threshold is reached by chance about once in 20,000.
_MIN_EVIDENCE = 15.0
_MIN_PRIOR = 1e-6


def extract_distinct_words(text: bytes | None) -> set[str]:
    """Return the distinct words of a text, lowercased."""
    words = set()
    for chunk in iter_text_chunks(text or b""):
        words.update(_WORD.findall(chunk.decode(errors="replace").lower()))
    return words


def terms_of(word: str) -> list[str]:
    """Return the word and its prefix stems, each stem marked with a trailing hyphen."""
    return [
        word,
        *(
            word[:length] + "-"
            for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
        ),
    ]


def compute_term_values(words: Iterable[str]) -> dict[str, float]:
    """Compute the saturated frequency of each term from the distinct words of a text."""
    counts = Counter(chain.from_iterable(map(terms_of, words)))
    return {
        term: count * (_SATURATION + 1) / (count + _SATURATION)
        for term, count in counts.items()
    }


def find_terms(texts: pa.Array, terms: Iterable[str]) -> pa.ListArray:
    """For each text, return the index (``number``) and value (``amount``) of each matching term, sorted by index."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    prefixes = {term[:_SHORTEST_STEM] for term in term_ids}

    def extract_features(text: pa.Scalar) -> list[tuple[int, float]]:
        values = compute_term_values(
            word
            for word in extract_distinct_words(text.as_py())
            if word[:_SHORTEST_STEM] in prefixes
        )
        return sorted(
            (term_ids[term], value)
            for term, value in values.items()
            if term in term_ids
        )

    return pa.array(
        map(extract_features, texts),
        pa.list_(pa.struct({"number": pa.int32(), "amount": pa.float64()})),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model that scores a text as the sigmoid of the bias plus the weighted sum of its term values."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1. Null or empty text has no terms, so it gets the minimum score."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            rows, term_ids, values = _to_sparse_entries(find_terms(texts, self.weights))
            weights = np.fromiter(self.weights.values(), np.float64)
            return pa.array(
                sigmoid(
                    self.bias
                    + np.bincount(rows, weights[term_ids] * values, len(texts))
                )
            )

        return toxicity(text.cast("binary"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, unchanged and including duplicates.

        Long texts are not truncated. No columns are added, so names cannot collide. Empty input returns no rows.
        """
        return docs.where(self.score(docs["text"]) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_toxic: int = 10_000,
    max_unlabelled: int = 30_000,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic, against a sample drawn regardless of label.

    Texts are deduplicated, and a text is positive if any of its copies has a toxic label. If there are no positives,
    as with empty input, this warns and returns a model that accepts everything. Every term that passes a
    likelihood-ratio test is used as a feature. Columns other than those named here are ignored.

    Args:
        labels: Rows of ``doc_id`` and ``toxic`` (1 or 0). Rows with a null in either column are ignored.
        prior: The fraction of toxic texts in the corpus. Defaults to the fraction among labelled texts, which is the
            only use of the negative labels, so set it if the labels are not a random sample. If there are no negative
            labels, it is estimated from the terms.
        max_toxic, max_unlabelled: Maximum number of training texts of each kind. Only their discriminative terms are
            collected to the driver.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        *named_columns(digest="xxhash64(coalesce(text, ''))", text="binary(text)"),
    )
    with materialized(spark, texts.drop("text")) as digests:
        labelled = digests.join(
            labels.selectExpr("doc_id", "int(toxic = 1) AS toxic").dropna(), "doc_id"
        )
        text_labels = labelled.groupBy("digest").agg(*named_columns(toxic="max(toxic)"))
        toxic_rate = text_labels.selectExpr("avg(toxic)").first()[0]
        if not toxic_rate:
            warnings.warn(
                "No document is confirmed as toxic, so the model accepts every text",
                stacklevel=2,
            )
            return ToxicityModel({}, math.log(_MIN_PRIOR))
        toxic = bounded_sample(
            text_labels.where("toxic = 1").select("digest"), "digest", max_toxic
        )
        unlabelled = bounded_sample(
            digests.select("digest").distinct(), "digest", max_unlabelled
        )
        toxic, unlabelled = derive_columns(toxic, toxic="true"), derive_columns(
            unlabelled, unlabelled="true"
        )
        sample_flags = toxic.join(unlabelled, "digest", "full").fillna(False)
        sampled_texts = (
            texts.drop("doc_id")
            .join(F.broadcast(sample_flags), "digest")
            .dropDuplicates(["digest"])
        )
        with materialized(spark, sampled_texts) as sample:
            return _fit(
                sample,
                _select_discriminative_terms(sample),
                prior or (toxic_rate if toxic_rate < 1 else None),
            )


def _select_discriminative_terms(sample: DataFrame) -> list[str]:
    """Select terms that are over twice as frequent in toxic texts as in the rest and pass a likelihood-ratio test."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_as_tables(batches, 1024):
            for is_toxic in (True, False):
                counts = defaultdict(float)
                for text in table.filter(as_numpy(table, "toxic") == is_toxic)["text"]:
                    for term, value in compute_term_values(
                        extract_distinct_words(text.as_py())
                    ).items():
                        counts[term] += value
                sums = np.fromiter(counts.values(), np.float64)
                columns = [
                    pa.array(list(counts), pa.string()),
                    sums * is_toxic,
                    sums * (not is_toxic),
                ]
                yield pa.record_batch(columns, names=["term", "toxic", "other"])

    toxic_rate = sample.selectExpr("avg(int(toxic))").first()[0]
    partial_counts = sample.select("text", "toxic").mapInArrow(
        count_terms, "term string, toxic double, other double"
    )
    totals = partial_counts.groupBy("term").agg(
        *named_columns(toxic="sum(toxic)", other="sum(other)")
    )
    llr_sql = " + ".join(
        f"IF({count_col} = 0, 0, 2 * {count_col} * ln({count_col} / ((toxic + other) * {expected_rate}D)))"
        for count_col, expected_rate in (
            ("toxic", toxic_rate),
            ("other", 1 - toxic_rate),
        )
    )
    candidates = derive_columns(
        totals.where(f"toxic * {1 - toxic_rate}D > 2 * other * {toxic_rate}D"),
        evidence=llr_sql,
    )
    return sorted(
        row.term for row in candidates.where(f"evidence >= {_MIN_EVIDENCE}").collect()
    )


def _fit(sample: DataFrame, terms: list[str], prior: float | None) -> ToxicityModel:
    @F.arrow_udf("array<struct<number: int, amount: double>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return find_terms(texts, terms)

    table = (
        sample.withColumn("terms", extract_features("text"))
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )
    examples = Examples(
        *_to_sparse_entries(table["terms"]),
        as_numpy(table, "toxic"),
        as_numpy(table, "unlabelled"),
    )
    prior = np.clip(
        prior or estimate_prior(examples, len(terms)), _MIN_PRIOR, 1 - _MIN_PRIOR
    )
    weights, bias = fit_weights(examples, len(terms), prior)
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
    )


def _to_sparse_entries(features: pa.ListArray | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert the output of ``find_terms`` to sparse COO arrays: row indices, term indices and values."""
    fields = (
        pc.struct_field(pc.list_flatten(features), name)
        for name in ("number", "amount")
    )
    return [
        np.asarray(values) for values in (pc.list_parent_indices(features), *fields)
    ]
