"""Reference implementations of selected corpus queries in DuckDB SQL, over views of the tables."""

# Folds are assigned by the CRC-32 of the id's digits, computed bitwise (reflected polynomial).
ADD_ONE_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           xor(list_reduce(
               list_prepend(4294967295, flatten(list_transform(
                   string_split(doc_id::VARCHAR, ''),
                   lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]))),
               lambda crc, octet: xor(xor(crc, octet) >> 1, (xor(crc, octet) & 1) * 3988292384)
           ), 4294967295) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), 'END')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

_TOP_FIVE_SQL_TEMPLATE = """
WITH usable AS (
    SELECT vec_id, {vector} AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) AND {condition}
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, {score} AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

TOP_COSINES_SQL = _TOP_FIVE_SQL_TEMPLATE.format(
    vector="embedding::DOUBLE[]",
    condition="len(list_filter(embedding, lambda x: x <> 0)) > 0",
    score="list_cosine_similarity(q.v, c.v)",
)

TOP_INNER_PRODUCTS_SQL = _TOP_FIVE_SQL_TEMPLATE.format(
    vector="list_transform(embedding, lambda x: floor(256 * x::DOUBLE))",
    condition="true",
    score="list_inner_product(q.v, c.v)::BIGINT",
)

_TERMS_SQL = r"""unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

TOP_BM25_SCORES_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents)
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, 50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM counts GROUP BY doc_id
), weights AS (
    SELECT term,
           floor(1000 * ln((SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1)))::BIGINT
               AS w
    FROM counts GROUP BY term
), asked AS (
    SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
), scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""
