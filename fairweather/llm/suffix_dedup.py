"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

The texts are shuffled once, into blocks of a few megabytes. Each block then makes two round trips to the buckets:

1. It sends a hash of the first half window of each sampled suffix (see ``suffix_blocks``) to find out which are
   unique in the corpus. Most are, and can be pruned because they cannot match anything.
2. It sorts the remaining suffixes and sends them as front-coded runs. Each bucket merges its runs into its partition
   of the suffix array (see ``suffix_merge``), finds duplicates from the common prefix lengths, and responds with the
   byte ranges to remove.

Suffixes with the same prefix go to the same bucket. To avoid skew from hot prefixes, such as a line shared by a third
of the corpus, their windows are bucketed individually by a hash of the full window. Identical suffixes within a run
are sent once. Hashes only select candidates for comparison, so the result is exact.

Responses come back in request order, which the block recomputes. As a result, positions are never sent, and all
executor state can be recomputed.

Every block sends a message to every bucket, so messages shrink as the corpus grows. Once they are too small to shuffle
efficiently as individual rows, they are batched and sent through a multi-hop shuffle (see ``routing``).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from fairweather.functions.expressions import named_columns, quoted
from fairweather.llm.buffers import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    iter_chunk_slices,
)
from fairweather.llm.byte_planes import BytePlaneCodec
from fairweather.llm.routing import MultiHopShuffle, min_hops
from fairweather.llm.rows import nest_row, unnest_row
from fairweather.llm.suffix_blocks import MAX_WIDTH, MIN_WIDTH, Block, Suffixes
from fairweather.llm.suffix_merge import (
    common_prefix_lengths,
    front_code,
    merge_runs,
    remainder_offsets,
)
from fairweather.operators.arrays import sort_table

_UNIQUE, _SHARED, _CROWDED = range(3)
_RUN_BYTES = 12 << 20

# If blocks are smaller than _TASK_BYTES or outnumber _MAX_TASKS, a task processes several sequentially.
_TASK_BYTES, _MAX_TASKS = 8 << 20, 1 << 16

# Messages are shuffled as individual rows if each covers at least _TEXT_PER_MESSAGE bytes of text.
# Otherwise they are batched, and a task produces at most _FAN_OUT batches at a time.
_TEXT_PER_MESSAGE, _FAN_OUT = 1024, 1024


def _message_schema(*payload_columns: str) -> pa.Schema:
    """Build a schema for messages between blocks and buckets, with one message per (block, run, bucket)."""
    routing_fields = [(name, pa.int32()) for name in ("block", "run", "bucket")]
    return pa.schema(
        [*routing_fields, *((name, pa.binary()) for name in payload_columns)]
    )


_HASH_SCHEMA = _message_schema("hashes", "counts")
_RUN_SCHEMA = _message_schema("lengths", "rests", "contexts", "doc_ids")
_RESPONSE_SCHEMA = _message_schema("answers")
_RESULT_SCHEMA = "kept binary, spans array<struct<start: bigint, stop: bigint>>"


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 8 << 20,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every span of at least ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds or replaces two columns: ``kept``, the remaining UTF-8 bytes, and ``spans``, the ``start`` and ``stop`` of each
    maximal removed span. Matches are found in the original input and never cross document boundaries. Rows with equal
    ids are not deduplicated against each other, and rows with a null id are excluded from matching. Null text is
    treated as empty, and an empty input produces an empty output.

    Args:
        whole_characters: Extend removed spans to character boundaries, so that ``kept`` is valid UTF-8.
        block_bytes: Average number of text bytes a task holds at a time. Documents are never split.
        crowd: Skew threshold. If more suffixes than this share a prefix, their windows are spread across buckets.
    """
    if not MIN_WIDTH <= min_bytes <= MAX_WIDTH or not 0 < crowd < 0xFFFF:
        raise ValueError(
            f"min_bytes must be from {MIN_WIDTH} to {MAX_WIDTH}, and crowd from 1 to {0xFFFF - 1}"
        )
    total_bytes = (
        docs.select(*named_columns(size="coalesce(sum(octet_length(text)), 0)"))
        .first()
        .size
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    columns = [name.lower() for name in docs.columns]
    stages = _DedupStages(
        min_bytes,
        2 * num_blocks,
        crowd,
        whole_characters,
        columns.index("doc_id"),
        columns.index("text"),
    )
    num_tasks = min(
        num_blocks, max(math.ceil(total_bytes / _TASK_BYTES), parallelism), _MAX_TASKS
    )
    router = _MessageRouter(
        num_tasks,
        {"block": num_blocks, "bucket": stages.buckets},
        stages.buckets * _TEXT_PER_MESSAGE > block_bytes,
    )

    # Spark reuses this shuffle for all three passes. Salting with the input partition id spreads out identical rows.
    nested_df = nest_row(
        docs,
        block=f"int(pmod(xxhash64(doc_id, text, spark_partition_id()), {num_blocks}))",
    )
    docs_by_block = nested_df.repartitionById(num_tasks, F.col("block")).groupBy(
        F.col("block")
    )
    hashes_df = docs_by_block.applyInArrow(
        lambda block: stages.send_hashes(block), from_arrow_schema(_HASH_SCHEMA)
    )
    frequency_classes_df = router.to_buckets(hashes_df, stages.count_hashes)
    runs_df = router.to_blocks(
        docs_by_block,
        frequency_classes_df,
        stages.send_runs,
        from_arrow_schema(_RUN_SCHEMA),
    )
    duplicates_df = router.to_buckets(runs_df, stages.find_repeats)
    responses_df = frequency_classes_df.withColumn("is_kind", F.lit(1)).union(
        duplicates_df.withColumn("is_kind", F.lit(0))
    )
    deduped_df = router.to_blocks(
        docs_by_block,
        responses_df,
        stages.cut,
        StructType([nested_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    return unnest_row(deduped_df, kept="kept", spans="spans")


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, **options: int
) -> DataFrame:
    """Deduplicate ``text`` with ``remove_duplicate_spans`` at character boundaries, updating ``n_chars`` if present.

    The output has the same columns as the input. Documents whose text is removed entirely are dropped. Documents with
    no duplicate spans, including those with null or empty text, are unchanged.
    """
    nested_df = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")
    deduped_df = remove_duplicate_spans(
        nested_df, min_bytes, whole_characters=True, **options
    )
    columns = {name: f"others.{quoted(name)}" for name in docs.columns}
    for name in docs.columns:
        if name.lower() == "text":
            columns[name] = "IF(size(spans) = 0, text, string(kept))"
        elif name.lower() == "n_chars":
            length_expr = f"CAST(length(string(kept)) AS {docs.schema[name].dataType.simpleString()})"
            columns[name] = f"IF(size(spans) = 0, {columns[name]}, {length_expr})"
    return deduped_df.where("size(spans) = 0 OR length(kept) > 0").select(
        *named_columns(**columns)
    )


@dataclass(frozen=True)
class _MessageRouter:
    """Shuffles messages to their destination bucket or block and applies a stage function to each group."""

    tasks: int
    targets: dict[str, int]
    in_parcels: bool

    def to_buckets(
        self, messages: DataFrame, stage: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        buckets, decode = self._deliver(messages, "bucket")
        return buckets.applyInArrow(
            lambda received: stage(decode(received)),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )

    def to_blocks(
        self,
        docs_by_block: GroupedData,
        messages: DataFrame,
        stage: Callable,
        output_schema: StructType,
    ) -> DataFrame:
        (blocks, decode), arrow_schema = self._deliver(
            messages, "block"
        ), to_arrow_schema(output_schema)
        return docs_by_block.cogroup(blocks).applyInArrow(
            lambda rows, received: stage(rows, decode(received)).cast(arrow_schema),
            output_schema,
        )

    def _deliver(
        self, messages: DataFrame, partition_key: str
    ) -> tuple[GroupedData, Callable[[pa.Table], pa.Table]]:
        if not self.in_parcels:
            return (
                messages.repartitionById(self.tasks, F.col(partition_key)).groupBy(
                    F.col(partition_key)
                ),
                lambda rows: rows,
            )
        codec = BytePlaneCodec(to_arrow_schema(messages.schema), ("block", "bucket"))
        num_targets = self.targets[partition_key]
        shuffle = MultiHopShuffle(
            codec, partition_key, num_targets, min_hops(num_targets, _FAN_OUT)
        )
        return (
            shuffle.deliver(shuffle.pack_rows(messages), self.tasks).groupBy(
                F.col(partition_key)
            ),
            shuffle.open,
        )


class _Run(NamedTuple):
    """A subset of a block's ``suffixes``, along with its distinct suffixes sorted by bucket and content."""

    suffixes: Suffixes
    distinct_of: np.ndarray
    firsts: np.ndarray
    buckets: np.ndarray
    strings: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class _DedupStages:
    """The executor-side stages of the deduplication pipeline, in execution order."""

    width: int
    buckets: int
    crowd: int
    whole_characters: bool
    id_field: int
    text_field: int

    def send_hashes(self, rows: pa.Table) -> pa.Table:
        block, messages = self._open(rows)[1], []
        for run_id, suffixes in enumerate(block.anchored_suffixes()):
            keys, counts = np.unique(
                self._keys(block, suffixes.start, block.gram), return_counts=True
            )
            routing_columns, bounds = _route_messages(rows, run_id, keys >> 32)
            payloads = (
                keys.astype("<u4"),
                np.minimum(counts, self.crowd + 1).astype("<u2"),
            )
            messages.append(
                [
                    *routing_columns,
                    *(to_binary_array(payload, bounds) for payload in payloads),
                ]
            )
        return _messages_to_table(messages, _HASH_SCHEMA)

    def count_hashes(self, messages: pa.Table) -> pa.Table:
        hashes, offsets = to_byte_buffer(messages["hashes"])
        inverse_indices = np.unique(hashes.view("<u4"), return_inverse=True)[1]
        totals = np.bincount(
            inverse_indices, to_byte_buffer(messages["counts"])[0].view("<u2")
        )[inverse_indices]
        frequency_classes = np.select(
            [totals > self.crowd, totals > 1], [_CROWDED, _SHARED], _UNIQUE
        )
        return _build_response(
            messages, frequency_classes.astype(np.uint8), offsets // 4
        )

    def send_runs(self, rows: pa.Table, frequency_classes: pa.Table) -> pa.Table:
        block, messages = self._open(rows)[1], []
        for run_id, run in enumerate(self._sorted_runs(block, frequency_classes)):
            start, before, after = run.suffixes.take(run.firsts)
            routing_columns, bounds = _route_messages(rows, run_id, run.buckets)
            shared_lengths, remainders = front_code(run.strings, after, bounds[:-1])
            payloads = [
                to_binary_array(
                    np.column_stack([shared_lengths, before, after]), bounds
                ),
                to_binary_array(
                    remainders, remainder_offsets(shared_lengths, after)[bounds]
                ),
                to_binary_array(
                    run.contexts[_length_mask(before, block.reach)],
                    lengths_to_offsets(before)[bounds],
                ),
                to_binary_array(block.doc_ids_at(start).astype("<i8"), bounds),
            ]
            messages.append([*routing_columns, *payloads])
        return _messages_to_table(messages, _RUN_SCHEMA)

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """For each suffix, return how many bytes before and after its start match a document with a smaller id."""
        lengths, offsets = to_byte_buffer(messages["lengths"])
        shared_lengths, before, after = (
            lengths.view(np.min_scalar_type(self.width)).reshape(-1, 3).T
        )
        bounds = offsets // (3 * shared_lengths.itemsize)
        order, prefix_lengths = merge_runs(
            shared_lengths,
            after,
            to_byte_buffer(messages["rests"])[0],
            bounds[:-1],
            self.width,
        )

        contexts = np.zeros((len(order), max(1, before.max())), np.uint8)
        contexts[_length_mask(before, contexts.shape[1])] = to_byte_buffer(
            messages["contexts"]
        )[0]
        doc_ids = to_byte_buffer(messages["doc_ids"])[0].view("<i8")
        match_lengths = np.empty((len(order), 2), shared_lengths.dtype)
        match_lengths[order] = self._covered(
            prefix_lengths,
            *(field[order] for field in (contexts, before, after, doc_ids)),
        )
        return _build_response(messages, match_lengths, bounds)

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        documents, block = self._open(rows)
        match_lengths = (
            _concat_responses(responses.filter(pc.field("is_kind") == 0))
            .view(block.length_type)
            .reshape(-1, 2)
        )
        duplicate_ranges = [np.empty((2, 0), np.int64)]
        for run in self._sorted_runs(block, responses.filter(pc.field("is_kind") == 1)):
            (before, after), match_lengths = (
                match_lengths[run.distinct_of].T,
                match_lengths[len(run.firsts) :],
            )
            start = run.suffixes.start
            doc_ids = block.doc_ids_at(run.suffixes.start)
            is_local_duplicate = doc_ids > doc_ids[run.firsts][run.distinct_of]
            before = np.where(is_local_duplicate, run.suffixes.before, before)
            after = np.where(is_local_duplicate, run.suffixes.after, after)
            duplicate_ranges.append(
                np.stack([start - before, start + after])[:, after > 0]
            )
        remaining_bytes, spans = block.cut(
            *np.hstack(duplicate_ranges), self.whole_characters
        )
        return pa.table({"row": documents, "kept": remaining_bytes, "spans": spans})

    def _open(self, rows: pa.Table) -> tuple[pa.ChunkedArray, Block]:
        """Sort the rows so that every pass sees the same order, and return them with their ``Block``."""
        doc_ids, texts = (
            pc.struct_field(rows["row"], field)
            for field in (self.id_field, self.text_field)
        )
        order = pc.sort_indices(
            pa.table({"id": doc_ids, "text": texts}),
            [("id", "ascending"), ("text", "ascending")],
        )
        documents = rows["row"].take(order)
        return documents, Block(
            doc_ids.take(order), pc.struct_field(documents, self.text_field), self.width
        )

    def _keys(self, block: Block, starts: np.ndarray, count: int) -> np.ndarray:
        """Hash ``count`` bytes from each start into a key: the bucket id in the high 32 bits, then 32 hash bits."""
        hashes = block.hashes(starts, count)
        return (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF

    def _sorted_runs(self, block: Block, responses: pa.Table) -> Iterator[_Run]:
        """Yield the non-unique suffixes in sorted runs of bounded size."""
        unread = _concat_responses(responses)
        for suffixes in block.anchored_suffixes():
            keys, inverse_indices = np.unique(
                self._keys(block, suffixes.start, block.gram), return_inverse=True
            )
            frequency_classes = unread[inverse_indices]
            unread = unread[len(keys) :]
            suffixes = suffixes.take(frequency_classes != _UNIQUE)
            is_hot_key = frequency_classes[frequency_classes != _UNIQUE] == _CROWDED
            sizes = self.width * np.where(is_hot_key, block.window_counts(suffixes), 1)
            for chunk in iter_chunk_slices(lengths_to_offsets(sizes), _RUN_BYTES):
                yield self._sort(
                    block,
                    *block.one_per_window(suffixes.take(chunk), is_hot_key[chunk]),
                )
        if len(unread):
            raise RuntimeError(
                "A block has changed between two readings; store the documents first"
            )

    def _sort(
        self, block: Block, suffixes: Suffixes, is_single_window: np.ndarray
    ) -> _Run:
        start, before, after = suffixes
        keys = self._keys(block, start, block.gram)
        keys[is_single_window] = self._keys(block, start[is_single_window], self.width)
        buckets = (keys >> 32).astype(">u4")
        strings = block.read(start, self.width) * _length_mask(after, self.width)
        contexts = block.read(start - block.reach, block.reach)[:, ::-1] * _length_mask(
            before, block.reach
        )
        fields = (buckets[:, None], strings, contexts, np.column_stack([before, after]))
        records = _as_strings(np.hstack([field.view(np.uint8) for field in fields]))
        # The block is sorted by doc_id, so the first occurrence of each suffix has the smallest id.
        _, first_indices, inverse_indices = np.unique(
            records, return_index=True, return_inverse=True
        )
        return _Run(
            suffixes,
            inverse_indices,
            first_indices,
            buckets[first_indices],
            strings[first_indices],
            contexts[first_indices],
        )

    def _covered(
        self,
        prefix_lengths: np.ndarray,
        contexts: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the number of duplicated bytes before and after the start of each suffix.

        Scans the suffix array once for each offset at which a window can start before its suffix. Two such windows are
        equal if the suffixes' common prefix extends to the end of the window, and their contexts (the preceding bytes,
        reversed) match back to its start. All windows of a suffix overlap at the start of that suffix.
        """
        context_order = np.argsort(_as_strings(contexts))
        context_prefix_lengths = common_prefix_lengths(contexts[context_order])
        context_ranks = np.argsort(context_order)
        match_lengths = np.zeros((len(prefix_lengths), 2), np.int64)
        for lookback in range(contexts.shape[1] + 1):
            candidates = np.flatnonzero(
                (before >= lookback) & (after >= self.width - lookback)
            )
            suffix_groups = np.cumsum(prefix_lengths < self.width - lookback)[
                candidates
            ]
            context_groups = np.cumsum(context_prefix_lengths < lookback)[
                context_ranks[candidates]
            ]
            window_groups = np.unique(
                suffix_groups << 32 | context_groups, return_inverse=True
            )[1]
            min_doc_ids = np.full(len(candidates), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_groups, doc_ids[candidates])
            duplicates = candidates[doc_ids[candidates] > min_doc_ids[window_groups]]
            match_lengths[duplicates] = np.maximum(
                match_lengths[duplicates], [lookback, self.width - lookback]
            )
        return match_lengths


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _route_messages(
    rows: pa.Table, run_id: int, buckets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the (block, run, bucket) routing columns and message boundaries for items sorted by bucket."""
    distinct_buckets, first_indices = np.unique(
        buckets.astype(np.int32), return_index=True
    )
    source_columns = [
        np.full(len(distinct_buckets), value, np.int32)
        for value in (rows["block"][0].as_py(), run_id)
    ]
    return [*source_columns, distinct_buckets], np.append(first_indices, len(buckets))


def _messages_to_table(messages: list[list], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema=schema) for columns in messages], schema
    )


def _build_response(
    messages: pa.Table, payload: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return messages.select(["block", "run", "bucket"]).append_column(
        "answers", to_binary_array(payload, bounds)
    )


def _concat_responses(responses: pa.Table) -> np.ndarray:
    """Concatenate a block's response payloads into one byte buffer, in request order."""
    return to_byte_buffer(sort_table(responses, ["run", "bucket"])["answers"])[0]
