"""DuckDB SQL equivalents of the queries that can be expressed entirely in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, array_to_string(words[first : first + 9], ' ') AS phrase
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first
        FROM worded WHERE is_item AND len(words) > 0
    )
), runs AS (
    SELECT id, first, list(word) OVER (PARTITION BY id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM worded WHERE NOT is_item)
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS tried FROM runs)
    JOIN windows ON array_to_string(run[1 : tried], ' ') = phrase
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hit_words GROUP BY id
)
SELECT
    id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

BEST_MATCHING_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT
        vec_id, generate_subscripts(embedding, 1) AS axis, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS amount
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, sum(asking.amount * other.amount)::BIGINT AS score
    FROM components asking JOIN components other USING (axis)
    WHERE asking.vec_id % 50 = 0 AND other.vec_id <> asking.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
