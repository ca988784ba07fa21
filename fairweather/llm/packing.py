"""Pack documents into training sequences with best-fit bin packing on tokens, document count and attention cost.

Uses the weighted residual norm heuristic from Panigrahy et al., "Heuristics for Vector Bin Packing".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairweather.functions.expressions import named_columns
from fairweather.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    segment_positions,
)
from fairweather.llm.encoders import get_encoder_class, broadcast_vocabulary
from fairweather.llm.rows import nest_row, running_totals, unnest_row
from fairweather.operators.arrays import as_numpy
from fairweather.sources.scratch import materialize


@dataclass(frozen=True)
class Capacity:
    """Capacity limits for one sequence.

    Args:
        documents: Maximum number of chunks, for kernels that use a fixed-size table of document boundaries.
        attention: Maximum sum of squared chunk lengths, as a fraction of ``tokens`` squared. This balances the cost of
            intra-document attention. A chunk that exceeds the limit by itself gets its own sequence.
        weights: Weights of the unused token, document and attention fractions when choosing a sequence.
    """

    tokens: int = 4096
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields one chunk containing only the end id. Rows with null or
    duplicate ids are chunked too. Other columns are ignored, and empty input returns no chunks.
    """
    get_encoder = broadcast_vocabulary(
        docs.sparkSession, get_encoder_class(tokenizer), tokenizer
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in get_encoder().encode(batch["text"]):
                yield _build_chunk_batch(
                    doc_ids[: len(token_ids)], token_ids, end_id, max_tokens
                )
                doc_ids = doc_ids[len(token_ids) :]

    texts = docs.select(*named_columns(doc_id="bigint(doc_id)", text="string(text)"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_lengths), end_id
    ).astype("<u4")
    chunk_counts = doc_lengths // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(token_ids)), chunk_counts)
    chunk_indices = segment_positions(chunk_counts)
    starts = chunk_indices * max_tokens
    lengths = np.minimum(doc_lengths[doc_indices] + 1 - starts, max_tokens)
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        starts,
        lengths,
        to_binary_array(tokens, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def pack_chunks(
    chunks: DataFrame, capacity: Capacity, max_group_size: int = 8192
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Chunks are ranked by length and assigned round-robin to groups of at most ``max_group_size``, so each group mirrors
    the corpus's length distribution. Groups are packed in parallel using only the lengths. The result is independent
    of input partitioning, and empty input returns no rows.
    """
    with_row_id = materialize(nest_row(chunks, row_id="monotonically_increasing_id()"))
    lengths = with_row_id.select("row_id", "row.length", "row.doc_id", "row.piece")
    ranked = running_totals(lengths, ["-length", "doc_id", "piece", "row_id"], "length")
    num_groups = max(1, math.ceil(ranked.row_count / max_group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rows_before")
        sequences, offsets = best_fit(as_numpy(group, "length"), capacity)
        sequence_ids = sequences * num_groups + group["hand"][0].as_py()
        return pa.table(
            {"row_id": group["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    with_group_id = ranked.rows.select(
        "row_id",
        "length",
        "rows_before",
        *named_columns(hand=f"rows_before % {num_groups}"),
    )
    assignments = with_group_id.groupBy("hand").applyInArrow(
        pack_group, "row_id bigint, sequence_id bigint, offset bigint"
    )
    return unnest_row(
        with_row_id.join(assignments, "row_id"),
        sequence_id="sequence_id",
        offset="offset",
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk, assigning chunks in input order.

    Each chunk goes to the sequence that fits it in all three dimensions and leaves the smallest weighted residual
    norm, with ties going to the earliest. If no sequence fits, a new one is opened.
    """
    if lengths.max(initial=0) > capacity.tokens:
        raise ValueError(
            f"A piece of {lengths.max()} tokens cannot fit a sequence of {capacity.tokens}"
        )
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1.0, length**2])
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= length)
        residuals = remaining[:, candidates] - demand[:, None]
        norms = np.where((residuals >= 0).all(axis=0), weights @ residuals**2, np.inf)
        sequence_index = (
            candidates[norms.argmin()]
            if norms.min(initial=np.inf) < np.inf
            else num_sequences
        )
        sequences[chunk_index], offsets[chunk_index] = (
            sequence_index,
            capacity.tokens - remaining[0, sequence_index],
        )
        remaining[:, sequence_index] -= demand
        num_sequences = max(num_sequences, sequence_index + 1)
    return sequences, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = named_columns(
        pieces="array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    )
    concatenated_ids = named_columns(
        ids="aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids))"
    )
    chunk_metadata = named_columns(doc_ids="pieces.doc_id", lengths="pieces.length")
    return (
        packed.groupBy("sequence_id")
        .agg(*sorted_chunks)
        .select("sequence_id", *concatenated_ids, *chunk_metadata)
    )
