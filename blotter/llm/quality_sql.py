"""The quality verdicts of a table `documents` in DuckDB's SQL, stated apart from the rules' own code."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(content, chr(10))
            IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT row_no, place,
           string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS phrase
    FROM placed QUALIFY place + 4 <= n_words
), covered AS (
    SELECT row_no, unnest(range(place, place + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS repeated FROM covered GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(content, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           len(regexp_extract_all(content, '\p{Lu}')) AS n_capitals,
           len([x FOR x IN lines IF regexp_matches(x, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) AS n_bullet_lines,
           len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines,
           len([x FOR x IN lines IF regexp_matches(x, '[.!?。！？"''”»)][\x20\x09-\x0D]*$')]) AS n_sentence_lines
    FROM texts LEFT JOIN repeats USING (row_no)
), ledger AS (
    SELECT *, (
        (n_words < 10)::INT
        + 2 * (5 * n_repeat_words > n_words)::INT
        + 4 * (5 * n_symbols > n_words)::INT
        + 8 * (2 * n_dup_lines > n_lines)::INT
        + 16 * (word_chars < 2 * n_words)::INT
        + 32 * (word_chars > 15 * n_words)::INT
        + 64 * (5 * n_letters < 2 * word_chars)::INT
        + 128 * (5 * n_capitals > 3 * n_letters)::INT
        + 256 * (10 * n_bullet_lines > 9 * n_lines)::INT
        + 512 * (10 * n_ellipsis_lines > 3 * n_lines)::INT
        + 1024 * (n_words < 50)::INT
        + 2048 * (25 * n_sentence_lines < 3 * n_lines)::INT
    )::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 != 0 AS base_failed, failure_bits & 255 = 0 AS kept,
       n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines, n_sentence_lines,
       failure_bits, 'standard-1' AS policy
FROM ledger
"""
