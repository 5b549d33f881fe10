"""DuckDB query for the document quality verdicts, using grouped aggregations instead of array expressions."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - 6),
           lambda place: {'place': place, 'run': array_to_string(words[place : place + 7], ' ')}), recursive := true)
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(text, '[\p{L}\p{M}]')) AS n_letters,
           len(regexp_extract_all(text, '(?m)^[ \t\r]*[-*•‣◦]')) AS n_bullets,
           len(regexp_extract_all(text, '(?m)(\.\.\.|…)[ \t\r]*$')) AS n_ellipses,
           len(regexp_extract_all(text, '(?m)[.!?"”。][ \t\r]*$')) AS n_finished,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, [
        n_words < 20, 100 * n_repeat_words > 30 * n_words, word_chars NOT BETWEEN 2 * n_words AND 12 * n_words,
        10 * n_symbols > n_words, 10 * n_dup_lines > 3 * n_lines, 10 * n_letters < 6 * word_chars,
        2 * n_capitals > n_letters, 10 * n_bullets > 9 * n_lines, 10 * n_ellipses > 3 * n_lines,
        2 * n_finished < n_lines, n_words > 100000] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] OR fails[2] AS base_failed,
       NOT list_contains(fails[1:7], true) AS kept, 2 AS policy_version,
       list_sum(list_transform(fails, lambda failed, place: failed::INT << (place - 1)))::BIGINT AS failure_bits,
       coalesce(array_to_string(list_where(
           ['too_few_words', 'repeated_passages', 'odd_word_length', 'many_symbols', 'repeated_lines', 'few_letters',
            'shouting'], fails[1:7]), ','), '') AS failed_rules
FROM judged
"""
