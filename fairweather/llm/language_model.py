"""Score texts with an n-gram model trained on the corpus itself and smoothed by deleted interpolation.

Counts are never pruned, and no task holds the full model. Documents are tokenised into blocks on the map side. Each
block sends its distinct n-grams and their local counts to hash-partitioned bins. Each bin sums the counts and returns
the totals to every block in request order. This pre-aggregation avoids skew: even the most frequent word costs only
one record per block.

Blocks are cogrouped with their responses twice. The first pass fits the mixture weights on the held-out (deleted) fold,
using counts from the rest of the training data (see ``interpolation``). The second pass scores every token with those
weights and the full training counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fairweather.functions.expressions import named_columns
from fairweather.llm import interpolation
from fairweather.llm.buffers import (
    iter_blocks,
    lengths_to_offsets,
    iter_chunk_slices,
    run_starts,
)
from fairweather.llm.byte_planes import BytePlaneCodec
from fairweather.llm.interpolation import MAX_ORDER, OCTAVES, estimates_and_buckets
from fairweather.llm.ngrams import (
    COUNTED,
    DELETED,
    KEY_BITS,
    SCORED,
    TokenBlock,
    context_counts,
    dense_ranks,
)
from fairweather.llm.routing import MultiHopShuffle, min_hops
from fairweather.operators.arrays import as_numpy

_MAX_TASKS = 1 << 16
_CHUNK_TOKENS = 1 << 15

# Sentinel block id that each bin uses to report its distinct word count to home partition 0.
_CORPUS_STATS_ID = -1

_ROUTING_FIELDS = [("block", pa.int64()), ("bin", pa.int32())]
_REQUEST_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("key", pa.uint64()),
        ("count", pa.int32()),
        ("deleted", pa.int32()),
    ]
)
_RESPONSE_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("home", pa.int32()),
        ("count", pa.int64()),
        ("deleted", pa.int64()),
    ]
)

_BLOCK_SCHEMA = "home int, block bigint, ids array<bigint>, content array<binary>"
_EVENT_SCHEMA = pa.schema(dict.fromkeys(["bucket", "event", "tokens"], pa.int64()))
_COUNT_FIELDS = dict.fromkeys(
    ["doc_id", "n_tokens", "n_known", "train_tokens"], pa.int64()
)
_SCORE_SCHEMA = pa.schema(
    _COUNT_FIELDS | {"base_score": pa.float64(), "score": pa.float64()}
)


class ScoringResult(NamedTuple):
    """Per-document ``scores`` and the interpolation ``weights`` used to compute them.

    Each row of ``weights`` applies to tokens whose longest observed context belongs to an n-gram of that ``order`` and
    has a count in [``min_count``, 2 * ``min_count``). Its ``weights`` array covers the uniform distribution and each
    order up to ``order``.
    """

    scores: DataFrame
    weights: DataFrame


def score_texts(
    docs: DataFrame,
    training: str = "true",
    deleted: str = "pmod(xxhash64(doc_id), 10) = 0",
    order: int = 3,
    pseudo_count: float = 0.1,
    block_bytes: int = 8 << 20,
    fan_out: int = 8192,
) -> ScoringResult:
    """Train on the documents matching the SQL predicate ``training``, then score every document.

    Each text is tokenised into ASCII-lowercased words plus an end token. Each input row produces one row of ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``. ``score`` is
    the text's log10 probability, and ``base_score`` is the same under a unigram model smoothed with ``pseudo_count``.
    Both models treat all out-of-vocabulary words as one extra vocabulary entry.

    A null or empty text has only the end token. Duplicate rows are counted separately, null ids are passed through,
    and null predicates are treated as false. With no training text every score is 0, and empty input returns no rows.
    Other columns are used only by the predicates. Long texts are never split, and a task needs roughly 30 times a
    text's size in memory to score it.

    Args:
        deleted: SQL predicate for the training documents held out to fit the weights. The rest supply the counts.
        block_bytes: Bytes of text a task holds in memory at a time.
        fan_out: Block count above which records are routed through a multi-hop shuffle.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    fold = f"IF({training}, IF({deleted}, {DELETED}, {COUNTED}), {SCORED})"
    texts = docs.select(
        *named_columns(
            doc_id="bigint(doc_id)",
            fold=f"tinyint({fold})",
            text="binary(coalesce(text, ''))",
        )
    )
    total_bytes = (
        texts.select(*named_columns(size="coalesce(sum(octet_length(text) + 1), 0)"))
        .first()
        .size
    )
    num_bins = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    hops = min_hops(num_bins, fan_out)
    num_tasks = min(num_bins, _MAX_TASKS)
    scatter = MultiHopShuffle(
        BytePlaneCodec(_REQUEST_SCHEMA, stepwise=("block", "bin", "key")),
        "bin",
        num_bins,
        hops,
    )
    gather = MultiHopShuffle(
        BytePlaneCodec(_RESPONSE_SCHEMA, stepwise=("block", "bin", "home")),
        "home",
        num_bins,
        hops,
    )
    stages = _ScoringStages(order, pseudo_count, block_bytes, scatter, gather)

    # Spark computes each of these three shuffles once and reuses the exchange wherever the plan reads it.
    blocks = texts.mapInArrow(
        lambda batches: stages.make_blocks(batches), _BLOCK_SCHEMA
    ).repartitionById(num_tasks, F.col("home"))
    requests = blocks.groupBy("home").applyInArrow(
        lambda rows: stages.ask(rows), scatter.parcels
    )
    totals = (
        scatter.deliver(requests, num_tasks)
        .groupBy("bin")
        .applyInArrow(lambda packed: stages.answer(packed), gather.parcels)
    )
    responses = gather.deliver(totals, num_tasks)

    word_counts = responses.groupBy("home").applyInArrow(
        lambda packed: stages.count_words(packed), "words bigint"
    )
    vocab_size = word_counts.select(
        *named_columns(size="coalesce(sum(words), 0) + 1")
    ).scalar()
    cogrouped = blocks.groupBy("home").cogroup(responses.groupBy("home"))
    events = cogrouped.applyInArrow(
        lambda rows, packed: stages.list_events(rows, packed),
        from_arrow_schema(_EVENT_SCHEMA),
    )
    held_out = (
        events.groupBy("bucket", "event")
        .agg(*named_columns(tokens="sum(tokens)"))
        .withColumn("vocabulary", vocab_size)
    )
    fitted = held_out.groupBy("bucket").applyInArrow(
        _fit_bucket, "bucket bigint, weights array<double>"
    )

    # There are at most 64 buckets per order, so the full set of weights is small enough to attach to every block.
    model = {
        "vocabulary": vocab_size,
        "fitted": fitted.select(*named_columns(all="collect_list(struct(*))")).scalar(),
    }
    with_model = (
        blocks.withColumns(model).groupBy("home").cogroup(responses.groupBy("home"))
    )
    scores = with_model.applyInArrow(
        lambda rows, packed: stages.score(rows, packed),
        from_arrow_schema(_SCORE_SCHEMA),
    )
    context_cols = named_columns(
        order=f"int(bucket DIV {OCTAVES})",
        min_count=f"shiftleft(1L, int(bucket % {OCTAVES}))",
    )
    return ScoringResult(scores, fitted.select(*context_cols, "weights"))


def _fit_bucket(events: pa.Table) -> pa.Table:
    bucket, vocab_size = (events[name][0].as_py() for name in ("bucket", "vocabulary"))
    events = events.sort_by("event")
    estimates = interpolation.decode_events(
        as_numpy(events, "event"), bucket // OCTAVES
    )
    components = np.vstack([np.full(len(events), 1 / vocab_size), estimates])
    weights = interpolation.fit_mixture(components, as_numpy(events, "tokens"))
    return pa.table({"bucket": [bucket], "weights": [weights]})


@dataclass(frozen=True)
class _ScoringStages:
    """Executor-side stages of the scoring pipeline, in execution order.

    ``home`` is the partition key that co-locates a block with its responses. A few blocks may share the same key.
    """

    order: int
    pseudo_count: float
    block_bytes: int
    out: MultiHopShuffle
    back: MultiHopShuffle

    def make_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_index, rows in enumerate(
            iter_blocks(batches, "text", self.block_bytes)
        ):
            block_id = np.array([TaskContext.get().partitionId() << 32 | block_index])
            content = TokenBlock.of(
                rows["text"].combine_chunks(), as_numpy(rows, "fold")
            ).pack()
            doc_ids = pa.ListArray.from_arrays(
                [0, len(rows)], rows["doc_id"].combine_chunks()
            )
            yield pa.record_batch(
                [self._homes(block_id), block_id, doc_ids, [content]],
                ["home", "block", "ids", "content"],
            )

    def ask(self, rows: pa.Table) -> pa.Table:
        def pack_requests(block_id: int, content: list[bytes]) -> pa.Table:
            keys, *counts = TokenBlock.unpack(content).count(self.order)
            bins = ((keys >> KEY_BITS - 32) * self.out.targets >> 32).astype(np.int32)
            return self.out.pack(
                pa.table(
                    [np.full(len(keys), block_id), bins, keys, *counts],
                    schema=_REQUEST_SCHEMA,
                )
            )

        return pa.concat_tables(
            map(pack_requests, rows["block"].to_pylist(), rows["content"].to_pylist())
        )

    def answer(self, packed: pa.Table) -> pa.Table:
        """Sum one bin's n-gram counts and return the totals to the requesting blocks.

        Held-out totals go only to the blocks that contributed to them, since no other block needs them.
        """
        requests = self.out.open(packed)
        block_ids, bins, keys, counts, deleted = (
            as_numpy(requests, name) for name in _REQUEST_SCHEMA.names
        )
        key_ranks = dense_ranks(keys)
        starts = run_starts(block_ids)
        totals, deleted_totals = (
            np.bincount(key_ranks, col).astype(np.int64)[key_ranks]
            for col in (counts, deleted)
        )
        home_ids = np.repeat(
            self._homes(block_ids[starts]), np.diff(starts, append=len(block_ids))
        )
        responses = pa.table(
            [block_ids, bins, home_ids, totals, deleted_totals * (deleted > 0)],
            schema=_RESPONSE_SCHEMA,
        )
        num_words = np.count_nonzero(
            np.bincount(key_ranks[(keys & 1 > 0) & (counts > 0)])
        )
        corpus_stats = pa.table(
            [[_CORPUS_STATS_ID], bins[:1], [0], [num_words], [0]],
            schema=_RESPONSE_SCHEMA,
        )
        return pa.concat_tables(map(self.back.pack, (responses, corpus_stats)))

    def count_words(self, packed: pa.Table) -> pa.Table:
        responses = self.back.open(packed.filter(as_numpy(packed, "home") == 0))
        return pa.table(
            {
                "words": responses.filter(
                    as_numpy(responses, "block") == _CORPUS_STATS_ID
                )["count"]
            }
        )

    def list_events(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        """Count held-out tokens by bucket and quantised estimates, both computed from the remaining training counts."""
        tables = [_EVENT_SCHEMA.empty_table().drop_columns("tokens")]
        for _, block, indices, responses in self._answered(rows, packed):
            indices = indices[:, np.repeat(block.folds == DELETED, block.lengths)]
            retained_counts = (
                as_numpy(responses, "count")[indices]
                - as_numpy(responses, "deleted")[indices]
            )
            context_totals = context_counts(
                retained_counts, block.lengths[block.folds == DELETED]
            )
            estimates, buckets = estimates_and_buckets(
                retained_counts[1:], context_totals
            )
            tables.append(
                pa.table(
                    {"bucket": buckets, "event": interpolation.encode_events(estimates)}
                )
            )
        events = pa.concat_tables(tables).group_by(
            ["bucket", "event"], use_threads=False
        )
        return events.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "tokens"}
        )

    def score(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        if not len(rows):
            return _SCORE_SCHEMA.empty_table()
        vocab_size, fitted = (
            rows[name][0].as_py() for name in ("vocabulary", "fitted")
        )
        weights = interpolation.build_weight_table(
            {fit["bucket"]: fit["weights"] for fit in fitted}, self.order
        )
        tables = []
        for doc_ids, block, indices, responses in self._answered(rows, packed):
            totals = as_numpy(responses, "count")
            offsets = lengths_to_offsets(block.lengths)
            for chunk in iter_chunk_slices(offsets, _CHUNK_TOKENS):
                counts = totals[indices[:, offsets[chunk.start] : offsets[chunk.stop]]]
                scores = self._scores(counts, block.lengths[chunk], weights, vocab_size)
                tables.append(pa.table({"doc_id": doc_ids[chunk]} | scores))
        return pa.concat_tables(tables)

    def _scores(
        self,
        counts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        vocab_size: int,
    ) -> dict:
        estimates, buckets = estimates_and_buckets(
            counts[1:], context_counts(counts, lengths)
        )
        probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(weights.T, [1 / vocab_size, *estimates])
        )
        unigram_probs = (counts[1] + self.pseudo_count) / (
            counts[0] + self.pseudo_count * vocab_size
        )
        starts = lengths_to_offsets(lengths)[:-1]
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[1] > 0, starts, dtype=np.int64),
            "train_tokens": counts[0, starts],
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }

    def _homes(self, block_ids: np.ndarray) -> np.ndarray:
        """Assign home partitions with a low-discrepancy sequence, which balances blocks more evenly than hashing."""
        sequence = (block_ids >> 32) * 0.7548776662466927 + (
            block_ids & 0xFFFFFFFF
        ) * 0.5698402909980532
        return ((sequence - np.floor(sequence)) * self.back.targets).astype(np.int32)

    def _answered(self, rows: pa.Table, packed: pa.Table) -> Iterator[tuple]:
        """Yield each block's document ids, its tokens, the response index of each n-gram, and its responses."""
        responses = self.back.open(packed)
        requester_ids = as_numpy(responses, "block")
        bins = as_numpy(responses, "bin")
        for block_id, doc_ids, content in zip(
            rows["block"].to_pylist(), rows["ids"], rows["content"]
        ):
            block = TokenBlock.unpack(content.as_py())
            response_rows = np.flatnonzero(requester_ids == block_id)
            indices = block.ranks(self.order)
            if len(response_rows) != indices.max() + 1:
                raise RuntimeError(
                    "A block has changed between two readings; store the documents first"
                )
            key_order = response_rows[np.argsort(bins[response_rows], kind="stable")]
            yield doc_ids.values, block, indices, responses.select(
                ["count", "deleted"]
            ).take(key_order)
