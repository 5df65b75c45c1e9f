"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

CONTAINED_ITEMS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, text FROM documents UNION SELECT NULL, item_id, text FROM benchmark
    ), split AS (
        SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts
    ), phrases AS (
        SELECT doc_id, item_id, len(words) AS n_words, ' ' || array_to_string(words, ' ') || ' ' AS phrase FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id, item_id, unnest(list_transform(
            range(1, len(words) - 3), lambda i: array_to_string(words[i : i + 4], ' ')
        )) AS shingle
        FROM split
    ), items AS (
        SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL
    )
    SELECT doc_id, items.item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE doc_id IS NOT NULL
    GROUP BY doc_id, items.item_id, size HAVING containment >= 0.75
    UNION
    SELECT doc.doc_id, item.item_id, 1 FROM phrases doc JOIN phrases item ON contains(doc.phrase, item.phrase)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND item.n_words BETWEEN 1 AND 4"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i : i + 4], ' ')
        )) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
    ), reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, there FROM reachable JOIN links ON reached = here
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
    FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""

TOP_K_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS quantized FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.quantized, c.quantized)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""
