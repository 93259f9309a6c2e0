"""DuckDB SQL equivalents of the corpus queries whose full results can be reproduced exactly."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 75 * (one.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
