"""Reference DuckDB SQL over the input tables, used to check query results in tests."""

_LOWER_CASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equals AS (PARTITION BY coalesce(text, ''))
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 3, 1))),
        lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
    FROM split
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = sets.doc_id) AS n_links
FROM sets
"""

# Each candidate water level assumes that exactly the preceding sources are capped. Incorrect
# candidates underestimate the level, so take the maximum.
MIX_TARGETS = f"""
WITH sizes AS (
    SELECT doc_id, source, len({_LOWER_CASE_WORDS}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 2e0 * source_size AS cap,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (1.5e0 * sum(source_size) OVER () - sum(cap) OVER so_far + cap)
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY cap / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
