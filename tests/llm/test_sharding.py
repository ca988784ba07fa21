import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

from fairweather.llm.__main__ import main
from fairweather.llm.queries_sql import SHARD_ASSIGNMENTS
from fairweather.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import (
    NO_COALESCE_CONF,
    documents,
    make_edge_case_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
    session_settings,
)


def test_assigns_shard_by_document_midpoint(spark):
    rows = [(5, "x" * 14), (1, "é" * 17), (2, None), (3, "x" * 64), (4, "x" * 108)]
    sharded_df = assign_shards(documents(spark, rows), 3).drop("text")
    assert_rows_equal(
        sharded_df,
        [(1, 50, 0, 0), (2, 16, 0, 1), (3, 80, 1, 0), (4, 124, 2, 0), (5, 30, 2, 1)],
    )


def test_edge_case_and_duplicate_rows_across_many_partitions(spark):
    rows = [row for row in make_edge_case_documents() if row[0] != 1100] + [
        (7, "again")
    ] * 3000
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 7)
        assignments = sorted(
            collect_rows(
                sharded_df.select(
                    "shard", "slot", "size", "doc_id", "text", "row", "`a.b c`"
                )
            )
        )
    assert Counter(row[3:] for row in assignments) == Counter(
        (*row, "extra", "extra") for row in rows
    )
    doc_ids = [row[3] for row in assignments]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    sizes_by_shard = defaultdict(list)
    for shard, slot, size, *_ in assignments:
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    mean_shard_size = sum(row[2] for row in assignments) / 7
    assert all(
        abs(sum(sizes_by_shard[shard]) - mean_shard_size) < 3016 for shard in range(7)
    )


def test_very_long_text_and_fewer_documents_than_shards(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, ""), (2, "x" * 3_000_000), (3, "")]), 5
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 2, 0), (3, 4, 0)]
    )


def test_plan_matches_reference_prefix_sum_and_stores_no_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randbytes(rng.randrange(4000)).hex())
        for doc_id in rng.sample(range(10_000), 800)
    ]
    total_size = sum(len(text) + 16 for _, text in rows)
    offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, text in sorted(rows):
        size = len(text) + 16
        shard = (2 * offset + size) * 9 // (2 * total_size)
        expected.append((doc_id, size, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    with session_settings(spark, NO_COALESCE_CONF):
        plan_df = plan_shards(documents(spark, rows), 9)
    assert_rows_equal(plan_df, expected)
    assert (
        sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in plan_df.inputFiles()
        )
        < total_size / 10
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(n, str(n)) for n in range(6)]), 2),
        str(tmp_path / "shards"),
    )
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_rows(second_shard_df.select("slot", "text")) == [
        (0, "3"),
        (1, "4"),
        (2, "5"),
    ]


def test_sample_corpus_via_cli(spark, tmp_path):
    main(["balanced_shards", data_dir("sf0.01"), f"{tmp_path}/manifest"])
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert_matches_sql(
        manifest_df.select("doc_id", "size", "shard", "slot"),
        data_dir("sf0.01"),
        SHARD_ASSIGNMENTS,
    )
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal(
        manifest_df.select("doc_id", "text_crc32", "law", "grown_shard"), expected
    )
