-- uses: document_words
WITH windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, five) AS times
    FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
                 unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
          FROM document_words)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM windows, range(5) AS steps(step) WHERE times > 1 GROUP BY 1
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS n_doubled, coalesce(n, 0) AS n_repeat_words
    FROM document_words LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed OR 100 * n_symbols > 20 * n_words OR 100 * n_capitals > 40 * word_chars
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR 100 * n_dup_lines > 50 * len(lines) OR 100 * n_doubled > 35 * n_words) AS kept
FROM measures
