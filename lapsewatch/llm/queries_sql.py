"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, max(list_transform(embedding, lambda x: floor(256 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) AND vec_id IS NOT NULL
    GROUP BY vec_id
), scores AS (
    SELECT asked.vec_id AS query_id, held.vec_id, list_inner_product(asked.vector, held.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors held ON asked.vec_id != held.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), places AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), runs AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), phrases AS (
    SELECT doc, place, size, array_to_string(run[1:size], ' ') AS phrase FROM runs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM phrases JOIN windows USING (size, phrase)
), found AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc)
"""
