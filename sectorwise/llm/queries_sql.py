"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       if(original IS DISTINCT FROM page_id, original, NULL) AS refers_to
FROM originals
"""

# Requires a "folds" table or view with a held_out flag for each doc_id.
UNIGRAM_SCORES = r"""
WITH lowered AS (
    SELECT doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM lowered
),
counts AS (SELECT token, count(*) AS learned FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(learned), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(learned) AS n_known, train_tokens,
       sum(log10((coalesce(learned, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= size
),
repeats AS (SELECT doc_id, place, doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows),
marked AS (
    SELECT doc_id, place, word, coalesce(bool_or(is_repeat) OVER behind, false) AS is_removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
