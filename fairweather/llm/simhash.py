"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms")."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.llm.buffers import iter_text_chunks
from fairweather.llm.hamming import find_close_pairs
from fairweather.llm.rows import nest_row, unnest_row
from fairweather.operators.columns import derive_columns
from fairweather.operators.components import connected_components
from fairweather.operators.joins import join_summary
from fairweather.sources.scratch import materialize

_SEED = 42

# Composite key that distinguishes rows sharing an id. Sorts by id, nulls last.
_ROW_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash, where each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words joined by
    spaces, weighted by frequency. A shorter text forms a single shingle. Returns 0 if the text is null or has no words.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one text chunk at a time, carrying trailing words over so shingles can span chunk boundaries."""
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if is_short and words:
        yield [b" ".join(words)]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Documents match if their fingerprints are within Hamming distance ``max_distance``, and groups are the connected
    components of those matches. Texts with no words have fingerprint 0 and are matched like any other. A shared id
    alone is not a match. ``component_id`` is null if every id in the group is null. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", *named_columns(component_id="first_key.doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, with all its columns."""
    canonical_keys = (
        _group_near_duplicates(docs, shingle_words, max_distance)
        .where("key = first_key")
        .select("key")
    )
    return unnest_row(
        nest_row(docs, key=_ROW_KEY)
        .join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group ``first_key``, searching only distinct fingerprints."""
    fingerprints = materialize(
        docs.select(
            *named_columns(key=_ROW_KEY),
            fingerprint(docs["text"], shingle_words).alias("fingerprint")
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(*named_columns(first_key="min(key)"))
    )
    components = connected_components(find_close_pairs(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = derive_columns(
        distinct.join(components, "fingerprint", "left"),
        root="coalesce(root, fingerprint)",
    )
    canonical_keys = with_roots.groupBy("root").agg(
        *named_columns(first_key="min(first_key)")
    )
    return join_summary(
        fingerprints,
        join_summary(with_roots.drop("first_key"), canonical_keys, ["root"]),
        ["fingerprint"],
    )
