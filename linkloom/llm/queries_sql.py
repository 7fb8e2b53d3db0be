"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT is_item, id, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
),
item_windows AS (SELECT id AS item_id, words AS passage FROM ahead WHERE is_item AND (first = 1 OR len(words) = 13)),
document_windows AS (
    SELECT row_no, width, first, words[:width] AS passage
    FROM ahead JOIN (SELECT DISTINCT len(passage) AS width FROM item_windows) ON width <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(first, first + width)) AS word
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""
