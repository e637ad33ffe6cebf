"""What two of the reports return, stated plainly as SQL for DuckDB. The tests hold them to it."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), windows AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n
), repeats AS (
    SELECT doc_id, place AS start
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT w.doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words w ASOF LEFT JOIN repeats r ON w.doc_id = r.doc_id AND w.place >= r.start
    WHERE r.start IS NULL OR w.place >= r.start + 50
    GROUP BY w.doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_LOWER_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_LOWER_WORDS} AS words FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_LOWER_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i + 1:i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS passage
    FROM items
    WHERE len(words) > 0
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), stretches AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), places AS (
    SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM stretches
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + w.size)) AS hit
    FROM places p JOIN windows w ON p.size = w.size AND p.ahead[:p.size] = w.passage
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
