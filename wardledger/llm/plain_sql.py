"""DuckDB reference implementations of the near-duplicate queries, using all-pairs comparison.

These queries are only used to validate the Spark results on small tables, never in the Spark jobs.
"""

MINHASH_DEDUP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, 1 + greatest(len(words) - 3, least(len(words), 1))),
        lambda place: array_to_string(words[place:place + 3], ' '))) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.other, reached FROM reachable JOIN links USING (doc_id) WHERE reached < links.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT links.other, reached FROM reachable JOIN links USING (vec_id) WHERE reached < links.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
"""
