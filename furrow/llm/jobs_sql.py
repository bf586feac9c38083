"""Brute-force DuckDB reference queries for the text jobs that have a single correct result."""

_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _LOWER_ASCII.format("coalesce(text, '')")

TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(words[i:i + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(i)
    WHERE size > 0
),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS i,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda j: array_to_string(words[j:j + size - 1], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS names
    FROM (SELECT doc_id, item_id, unnest(range(i, i + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, text, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, text, list_distinct(list_transform(range(1, greatest(len(words) - 4, sign(len(words))) + 1),
                                                      lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM docs
), postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY text)) AS representative_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""
