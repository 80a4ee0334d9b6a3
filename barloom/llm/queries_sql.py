"""DuckDB SQL reference implementations of selected queries, used to verify their results in tests."""

WORD_COUNTS_BY_SOURCE_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""

_REACHABILITY_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
)
"""

EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
nodes AS (SELECT vec_id AS id FROM embeddings),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
),
{_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

DOCUMENT_DEDUP_SQL = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
nodes AS (
    SELECT id, IF(len(words) < 2, words,
        list_distinct(list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))
    ) AS shingles
    FROM texts
),
held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT x.id AS a, y.id AS b FROM held x JOIN held y USING (shingle)
    WHERE 100 * least(x.size, y.size) >= 80 * greatest(x.size, y.size)
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
{_REACHABILITY_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAREST_EMBEDDINGS_SQL = f"""
WITH {_VALID_VECTORS_CTE},
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH
texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
placed AS (
    SELECT is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
),
windows AS (SELECT DISTINCT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(size, 10)),
runs AS (
    SELECT id, place, run[:width] AS run FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item
),
hit AS (SELECT id, item_id, unnest(range(place, place + len(run))) AS place FROM runs JOIN windows USING (run)),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
