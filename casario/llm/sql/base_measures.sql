WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS document,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
placed AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
phrases AS (
    SELECT document, place, list(word) OVER next_five AS phrase
    FROM placed
    WINDOW next_five AS (
        PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
),
repeated AS (
    SELECT document, place
    FROM phrases
    WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY document, phrase) > 1
),
covered AS (
    SELECT document, count(DISTINCT word) AS n_words
    FROM (SELECT document, unnest(range(place, place + 5)) AS word FROM repeated)
    GROUP BY document
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM split
LEFT JOIN covered USING (document)
