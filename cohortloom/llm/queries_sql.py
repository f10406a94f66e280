"""Brute-force DuckDB implementations of the corpus queries expressible in SQL. They assume `doc_id` is unique."""

from cohortloom.llm.quality import STOP_WORDS

_STOP_WORDS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS words
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) t(step)
    GROUP BY doc_id
), totals AS (
    SELECT doc_id, sum(length(word))::BIGINT AS chars, count(*) FILTER (word IN ({_STOP_WORDS})) AS stops
    FROM placed GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 50, 'length', NULL),
            if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(n_words = 0 OR 50 * stops < n_words, 'stop_words', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            if(2 * n_dup_lines > len(lines), 'duplicate_lines', NULL),
            if(10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣▪◦]\s')]) > 9 * len(lines),
                'bullet_lines', NULL),
            if(10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) > 3 * len(lines),
                'ellipsis_lines', NULL)
        ) AS failed_rules
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN totals USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""

CONTAMINATION = rf"""
WITH document_words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM item_words WHERE width > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), document_windows AS (
    SELECT doc_id, place, width, words[1:width] AS run FROM ahead, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM document_windows JOIN item_windows USING (width, run)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM document_words LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text_order, lead(word, 2) OVER text_order) AS shingle
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
