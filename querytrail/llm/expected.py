"""Independent DuckDB reference queries for the jobs whose results can be expressed in SQL."""

from querytrail.llm.quality import STOP_WORDS

QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place FROM (
        SELECT row_id, place, list(word) OVER (
            PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS five
        FROM (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    )
    QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT place + step) AS covered
    FROM windows, range(5) AS steps(step)
    GROUP BY row_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) AS letterless,
           len([w FOR w IN words IF list_contains({STOP_WORDS}, lower(w))]) AS stops,
           len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) AS bullets,
           len([l FOR l IN lines IF suffix(l, '...') OR suffix(l, '…')]) AS ellipses
    FROM split LEFT JOIN repeats USING (row_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'n_words', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 12, 'mean_word_length', NULL),
        if(4 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(10 * letterless > 3 * n_words, 'letterless_word_ratio', NULL),
        if(n_words >= 50 AND 50 * stops < n_words, 'stop_word_ratio', NULL),
        if(5 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
        if(5 * n_dup_lines > 2 * n_lines, 'duplicate_line_ratio', NULL),
        if(n_words >= 50 AND 10 * bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
        if(n_words >= 50 AND 2 * ellipses > n_lines, 'ellipsis_line_ratio', NULL),
        if(n_words >= 50 AND n_words < 3 * n_lines, 'words_per_line', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           sha256(concat('42:', doc_id)) AS digest,
           [('0x' || substr(digest, 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS h
    FROM documents
), placed AS (
    SELECT *, len(units) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), pieces AS (
    SELECT *, coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
    FROM placed
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM pieces
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BENCHMARK_MATCHES_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT row_id, doc_id, term, count(*) AS tf
    FROM (
        SELECT row_id, doc_id, {_TERMS_SQL} AS term
        FROM (SELECT row_number() OVER () AS row_id, doc_id, text FROM documents)
        WHERE doc_id IS NOT NULL
    )
    GROUP BY ALL
), lengths AS (
    SELECT row_id, count(*) OVER () AS documents,
           10 + (90 * sum(tf) * documents) // sum(sum(tf)) OVER () AS m
    FROM counts
    GROUP BY row_id
), frequencies AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * m))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN frequencies USING (term) JOIN counts USING (term) JOIN lengths USING (row_id)
    GROUP BY item_id, row_id, doc_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
