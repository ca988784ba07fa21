import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    collect_rows,
    session_settings,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def collect_stage_results(spark, docs_df, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir("sf0.01")).write.parquet(str(output_dir / name))
        results.append(docs_df := spark.read.parquet(str(output_dir / name)))
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(1, 3000)
    passage = generate_text(2, 60)
    clean_text = generate_text(3, 200)
    texts = {
        # Synthetic toxic text. It is filtered out before deduplication, so document 2 keeps the text they share.
        1: f"You stupid worthless idiot, you pathetic moron! {clean_text}",
        2: clean_text,
        3: long_text,
        4: long_text + " more",
        5: f"{generate_text(4, 100)}.{passage}",
        6: f"{passage}\n{generate_text(5, 100)}",
        7: passage,
        8: None,
    }
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", None, len(text or "")) for n, text in texts.items()],
    )
    non_toxic_df, deduplicated_df, trimmed_df, packed_df = collect_stage_results(
        spark, docs_df, tmp_path
    )
    assert sorted(row[0] for row in collect_rows(non_toxic_df)) == [2, 3, 4, 5, 6, 7, 8]
    assert sorted(row[0] for row in collect_rows(deduplicated_df)) == [2, 3, 5, 6, 7, 8]
    expected_texts = {n: texts[n] for n in (2, 3, 5, 8)} | {
        6: f"\n{generate_text(5, 100)}"
    }
    assert sorted(collect_rows(trimmed_df)) == [
        (n, text, "en", None, len(text or ""))
        for n, text in sorted(expected_texts.items())
    ]
    assert {row[0] for row in collect_rows(packed_df)} == expected_texts.keys()


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_edge_case_rows_and_extra_columns_pass_through(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    )
    docs_df = docs_df.selectExpr(
        "*",
        "map('a', array(1.5)) AS tags",
        "TIMESTAMP '2020-01-01 12:00:00' AS fetched",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        *filtered_dfs, packed_df = collect_stage_results(spark, docs_df, tmp_path)
    assert_rows_equal(
        *(df.select("tags", "fetched").limit(1) for df in (filtered_dfs[-1], docs_df))
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert (
        packed_df.where("piece = 0").count()
        == filtered_dfs[-1].count()
        >= len(rows) // 2
    )


def test_sample_corpus(spark):
    retained_ids = {
        doc_id
        for doc_id, *_ in collect_rows(corpus_pipeline.run(spark, data_dir("sf0.01")))
    }
    texts = dict(sample_rows("documents", "doc_id", "text"))
    toxic_ids = {
        doc_id for doc_id, label in sample_rows("labels", "doc_id", "toxic") if label
    }
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(texts)
    )
    assert len(retained_ids & toxic_ids) < 0.2 * len(toxic_ids)
