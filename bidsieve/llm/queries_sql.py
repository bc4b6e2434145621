"""Brute-force DuckDB versions of the corpus queries expressible in SQL, for independent verification."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 50 = 0 AND query.vec_id != other.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""


def _shingles_sql(table: str, key: str) -> str:
    """Build SQL for each row's distinct five-word shingles. Case folding matches the search for Latin script."""
    words = r"regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN]+')"
    return f"""
    SELECT DISTINCT {key}, unnest(shingles) AS shingle FROM (
        SELECT {key}, [concat_ws(' ', run[1], run[2], run[3], run[4], run[5])
            FOR run IN list_zip(words, words[2:], words[3:], words[4:], words[5:], true)] AS shingles
        FROM (SELECT {key}, {words} AS words FROM {table}))"""


BENCHMARK_CONTAMINATION = f"""
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM ({_shingles_sql("documents", "doc_id")})
JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM ({_shingles_sql("benchmark", "item_id")})) USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles"""
