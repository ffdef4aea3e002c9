"""DuckDB reference queries for the corpus audits that can be expressed in SQL."""

INFILLING_EXAMPLES = """
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        sha256(concat('1:', doc_id)) AS digest
    FROM documents
), drawn AS (
    SELECT *, [('0x' || substr(digest, 8 * part + 1, 8))::BIGINT FOR part IN range(4)] AS draws
    FROM hashed
), cut AS (
    SELECT doc_id, whole, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        substr(whole, 1, low) AS head,
        substr(whole, low + 1, high - low) AS middle,
        substr(whole, high + 1) AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut"""


def build_triples_sql(embeddings: str, anchor_step: int = 100) -> str:
    """Build SQL that mines hard negatives from a table or subquery by brute-force scoring."""
    return f"""
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM {embeddings}
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % {anchor_step} = 0
), positives AS (
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, good.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY anchor_id, good.vec_id ORDER BY bad.score DESC, bad.vec_id)::INT AS rank,
    bad.vec_id AS negative_id, good.score AS positive_score, bad.score AS negative_score
FROM positives good JOIN scored bad USING (anchor_id)
WHERE NOT bad.is_alike AND 100 * bad.score BETWEEN 80 * good.score AND 100 * good.score
QUALIFY rank <= 5"""


TRAINING_TRIPLES = build_triples_sql("embeddings")
