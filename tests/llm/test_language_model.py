import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fairweather.llm.interpolation import fit_mixture
from fairweather.llm.language_model import score_texts
from fairweather.llm.queries import language_model_scores
from fairweather.llm.queries_sql import UNIGRAM_BASELINE
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    connect_duckdb,
    physical_plan,
    collect_rows,
)

FOLDS = {"training": "doc_id % 5 <> 0", "deleted": "doc_id % 5 = 1"}


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which the previous two words usually determine the next."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randint(0, 60)):
        word_ids.append(
            (word_ids[-1] * 3 + word_ids[-2]) % 40
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(
        f"W{word_id}" if rng.random() < 0.5 else f"w{word_id}"
        for word_id in word_ids[2:]
    )


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams of length 1 to ``order`` ending at each token."""
    tokens = ["start"] * order + (text or "").encode().lower().split() + ["end"]
    return [
        [tuple(tokens[stop - n : stop]) for n in range(1, order + 1)]
        for stop in range(order + 1, len(tokens) + 1)
    ]


class NgramCounts:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.grams = Counter(
            gram
            for text in texts
            for token_ngrams in ngrams(text, order)
            for gram in token_ngrams
        )
        self.contexts = Counter(gram[:-1] for gram in self.grams.elements())
        self.words = sum(len(gram) == 1 for gram in self.grams)

    def judge(self, token_ngrams: list[tuple]) -> tuple[tuple[int, int], list[float]]:
        """Return the interpolation bucket and the probability estimate for each order with an observed context."""
        with_context = [gram for gram in token_ngrams if self.contexts[gram[:-1]]]
        log2_count = (
            self.contexts[with_context[-1][:-1]].bit_length() - 1 if with_context else 0
        )
        return (len(with_context), log2_count), [
            self.grams[gram] / self.contexts[gram[:-1]] for gram in with_context
        ]


def reference_scores(rows: list[tuple], weights: dict, order: int) -> list[tuple]:
    counts = NgramCounts(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5], order
    )
    scores = []
    for doc_id, text in rows:
        doc_ngrams, total_tokens, score = ngrams(text, order), counts.contexts[()], 0
        for token_ngrams in doc_ngrams:
            (num_orders, log2_count), estimates = counts.judge(token_ngrams)
            nearest_buckets = sorted(
                (abs(bucket_log2 - log2_count), bucket_log2)
                for bucket_order, bucket_log2 in weights
                if bucket_order == num_orders
            )
            mixture = (
                weights[num_orders, nearest_buckets[0][1]]
                if nearest_buckets
                else [1 / (num_orders + 1)] * (num_orders + 1)
            )
            score += math.log10(
                math.sumprod(mixture, [1 / (counts.words + 1), *estimates])
            )
        unigram_counts = [counts.grams[token_ngrams[0]] for token_ngrams in doc_ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (counts.words + 1)))
            for count in unigram_counts
        )
        scores.append(
            (
                doc_id,
                len(doc_ngrams),
                sum(map(bool, unigram_counts)),
                total_tokens,
                base_score,
                float(score),
            )
        )
    return scores


def reference_weights(probabilities: list[list[float]]) -> np.ndarray:
    token_probs = np.array(probabilities)
    weights = np.ones(len(probabilities[0]))
    for _ in range(2000):
        weighted_probs = weights * token_probs
        weights = 1 + (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
    return weights / weights.sum()


def fitted_weights(scoring) -> dict:
    return {
        (order, count.bit_length() - 1): weights
        for order, count, weights in collect_rows(scoring.weights)
    }


@pytest.mark.parametrize(
    ("order", "options"),
    [
        (1, {}),
        (3, {}),
        (3, {"block_bytes": 20_000, "fan_out": 3}),
        (5, {"block_bytes": 5000}),
    ],
)
def test_scores_match_reference(spark, order, options):
    rows = [
        *((n, generate_markov_text(n)) for n in range(400)),
        *((n, generate_markov_text(7)) for n in range(400, 600)),
        *make_edge_case_documents(),
    ]
    scoring = score_texts(
        with_conflicting_columns(documents(spark, rows)),
        **FOLDS,
        order=order,
        **options,
    )
    assert_rows_equal(
        scoring.scores, reference_scores(rows, fitted_weights(scoring), order)
    )


def test_weights_match_reference_expectation_maximisation(spark):
    rows = [(n, generate_markov_text(n)) for n in range(1500)]
    train_counts = NgramCounts([text for n, text in rows if n % 5 > 1], 3)
    probs_by_bucket = defaultdict(list)
    for token_ngrams in (
        token_ngrams
        for n, text in rows
        if n % 5 == 1
        for token_ngrams in ngrams(text, 3)
    ):
        bucket, estimates = train_counts.judge(token_ngrams)
        probs_by_bucket[bucket].append([1 / (train_counts.words + 1), *estimates])
    actual_weights = fitted_weights(
        score_texts(documents(spark, rows), **FOLDS, block_bytes=10_000)
    )
    assert actual_weights.keys() == probs_by_bucket.keys()
    likelihood_ratios = []
    for bucket, probabilities in probs_by_bucket.items():
        quantized = [
            [
                uniform_prob,
                *(p and 2 ** (round(4 * math.log2(p)) / 4) for p in ngram_probs),
            ]
            for uniform_prob, *ngram_probs in probabilities
        ]
        assert actual_weights[bucket] == pytest.approx(
            reference_weights(quantized).tolist(), abs=1e-3
        )
        likelihood_ratios.extend(
            probabilities
            @ reference_weights(probabilities)
            / (probabilities @ np.array(actual_weights[bucket]))
        )
    # Mean log-likelihood lost on held-out tokens by quantizing the estimates.
    assert np.log10(likelihood_ratios).mean() < 1e-3
    assert actual_weights[3, 6][-1] > actual_weights[3, 0][-1]


def test_fit_mixture_recovers_true_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0, 0.1, 0.9]]
    )
    weights = np.array([0.2, 0.5, 0.3])
    assert fit_mixture(components, 1e7 * weights @ components) == pytest.approx(
        weights, abs=1e-4
    )


def test_empty_training_set_scores_zero_and_empty_table_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    assert_rows_equal(
        score_texts(docs_df, training="NULL").scores,
        [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)],
    )
    assert score_texts(documents(spark, [])).scores.isEmpty()


def test_multi_megabyte_text_is_scored_without_truncation(spark):
    rows = [(2, (generate_text(1, 1000) + "\n") * 500), (5, generate_text(1, 1000))]
    scores_df = score_texts(documents(spark, rows), **FOLDS, block_bytes=1 << 20).scores
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known"),
        [(2, 500_001, 500_001), (5, 1001, 1001)],
    )


def test_sample_corpus_counts_match_sql_and_held_out_scores_beat_baseline(spark):
    scores_df = language_model_scores(spark, data_dir("sf0.01"))
    rows = scores_df.collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 10 == 0]
    with connect_duckdb(data_dir("sf0.01")) as connection:
        connection.register(
            "held_out_ids", pa.table({"doc_id": [row.doc_id for row in held_out]})
        )
        assert_rows_equal(
            [row[:-1] for row in rows], connection.execute(UNIGRAM_BASELINE).fetchall()
        )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert "ReusedExchange" in physical_plan(scores_df)
