"""DuckDB equivalents of the results in ``queries`` that can be expressed in SQL."""

SHARD_ASSIGNMENTS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed"""

TOP_INNER_PRODUCTS = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS numbers FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.numbers, c.numbers)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""

# DuckDB has no CRC-32, so ``held_out_ids`` must be provided as a table with a ``doc_id`` column.
UNIGRAM_BASELINE = r"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT coalesce(sum(c), 0) AS n, count(*) AS v FROM counts)
GROUP BY ALL"""
