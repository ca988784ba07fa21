import pytest

from fairweather.llm.__main__ import main
from fairweather.llm.merkle import (
    build_manifest,
    find_changed_documents,
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_versions import reference_merkle_proofs, sha256
from tests.support import assert_rows_equal, create_df, physical_plan, session_settings


def table(spark, rows):
    return create_df(
        spark,
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
        rows,
    ).repartition(3)


def test_single_leaf_is_root_and_unknown_document_fails_verification(spark):
    known_row = (7, "é", None, -12, "")
    unknown_row = (8, "é", None, 0, "")
    leaf = sha256("1:7", "2:é", "-", "3:-12", "0:")
    proofs_df = verify_documents(
        table(spark, [known_row, unknown_row]),
        build_manifest(table(spark, [known_row])),
    )
    assert_rows_equal(
        proofs_df,
        [
            (7, leaf, leaf, leaf, [], leaf, True),
            (8, None, None, leaf, None, None, False),
        ],
    )


@pytest.mark.parametrize(("fan_out", "stride"), [(3, 1), (3, 4), (2, 3)])
def test_proofs_match_reference(spark, fan_out, stride):
    source_sizes = {
        "hot": 250,
        "": 1,
        "Z": 2,
        "a": 3,
        "é": 4,
        "\uffee": 9,
        "\U0001f642": 10,
        "x": 81,
        "y": 82,
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 1000, source, "en", n, f"line\n{n}")
        for n, source in enumerate(sources)
    ]
    rows += [
        (n, None, None, None, text)
        for n, text in [
            *make_edge_case_documents(),
            (1200, generate_text(1, 1000) * 500),
        ]
    ]
    # Deliberately tamper with each non-key field in a subset of rows.
    tampered_rows = {
        row: (*row[:field], None, *row[field + 1 :])
        for field in range(1, 5)
        for row in rows[field:400:9]
    }
    tampered_rows[rows[-1]] = (*rows[-1][:-1], rows[-1][-1][:-1])

    manifest = build_manifest(
        with_conflicting_columns(table(spark, rows)), fan_out=fan_out, stride=stride
    )
    docs_df = with_conflicting_columns(
        table(spark, [tampered_rows.get(row, row) for row in rows])
    )
    proofs_df = verify_documents(
        docs_df.selectExpr("*", "1 AS leaf", "1 AS path", "1 AS root"), manifest
    )
    assert "UnionLoop" in physical_plan(proofs_df)
    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": "10"}):
        assert_rows_equal(
            proofs_df, reference_merkle_proofs(rows, tampered_rows, fan_out)
        )


def test_each_document_verifies_once_with_replicated_upper_nodes(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, string(id), 'hot') AS source"
    )
    proofs_df = verify_documents(
        docs_df, build_manifest(docs_df, fields=docs_df.columns)
    )
    assert_rows_equal(
        proofs_df.selectExpr(
            "count(*)", "count(DISTINCT doc_id)", "count_if(verified)"
        ),
        [(40_000,) * 3],
    )


def test_later_snapshot_is_verified_against_stored_manifest(spark, tmp_path):
    def run_cli(command: str, snapshot: str, *options: str):
        main(
            [
                command,
                f"{tmp_path}/{snapshot}",
                f"{tmp_path}/{snapshot}/{command}",
                "--manifest-dir",
                manifest_dir,
                *options,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{snapshot}/{command}")

    manifest_dir = f"{tmp_path}/kept"
    rows = [(n, "web", None, 1, "x") for n in (None, 1, 2, 3, 3, 4)]
    # Deliberately modify one row, duplicate one, add one and delete two.
    later_rows = [
        (1, "web", None, 1, "y"),
        rows[2],
        rows[2],
        rows[3],
        rows[5],
        (5, None, None, None, None),
    ]
    for snapshot, snapshot_rows in {"first": rows, "later": later_rows}.items():
        with_conflicting_columns(table(spark, snapshot_rows)).write.parquet(
            f"{tmp_path}/{snapshot}/documents.parquet"
        )
    [(root, verified)] = (
        run_cli("document_proofs", "first")
        .select("root", "verified")
        .distinct()
        .collect()
    )
    assert verified
    assert_rows_equal(
        run_cli("document_proofs", "later", "--root", root)
        .where("NOT verified")
        .select("doc_id"),
        [(1,), (5,)],
    )
    expected_changes = [
        (None, 1, 0, "removed"),
        (1, 1, 1, "altered"),
        (2, 0, 1, "added"),
        (3, 1, 0, "removed"),
    ]
    assert_rows_equal(
        run_cli("document_changes", "later"), [*expected_changes, (5, 0, 1, "added")]
    )

    manifest = read_manifest(spark, manifest_dir)
    assert_rows_equal(
        find_changed_documents(table(spark, []), manifest)
        .groupBy("change")
        .sum("rows_gone"),
        [("removed", 6)],
    )
    with pytest.raises(FileExistsError):
        write_manifest(manifest, manifest_dir)
    with pytest.raises(ValueError, match=root):
        read_manifest(spark, manifest_dir, root=sha256("another"))
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, f"{tmp_path}/first")


def test_empty_corpus_has_no_root(spark):
    manifest = build_manifest(table(spark, []))
    assert (
        manifest.root is None and verify_documents(table(spark, []), manifest).isEmpty()
    )
