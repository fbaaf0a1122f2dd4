"""DuckDB reference SQL used by the tests to validate the exact parts of the corpus queries."""

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE three IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), kinds AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), orders AS (
    SELECT [chr(65 + (code // (5 ** place)::INT % 5)::INT) FOR place IN range(5)] AS letters
    FROM range(3125) AS codes(code) WHERE len(list_distinct(letters)) = 5
), steps AS (
    SELECT kinds.*, array_to_string(letters, '') AS filter_order, step::INT AS step,
           letters[step] AS letter, contains(fails, letter) AS failed,
           list_has_any(string_split(fails, ''), letters[1:step - 1]) AS gone
    FROM kinds, orders, range(1, 6) AS places(step)
)
SELECT part, filter_order, step,
       sum(if(NOT gone AND NOT failed, n, 0))::BIGINT AS kept,
       sum(if(NOT gone AND failed, n, 0))::BIGINT AS removed,
       sum(if(gone AND failed, n, 0))::BIGINT AS redundant,
       sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(NOT gone AND failed AND good, n, 0))::BIGINT AS good_lost,
       sum(if(NOT gone AND failed AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS filter
FROM steps GROUP BY part, filter_order, step, letter
"""

WORD_OCCURRENCES = r"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""

# The ``occurrences`` placeholder takes a subquery that returns one ``word`` row per occurrence.
SPELLING_GROUPS = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({occurrences})
    WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
           first(other ORDER BY n DESC, other) AS best
    FROM near JOIN words ON other = words.word GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 10 * n, best, NULL) AS form, if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), chains AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON next = forms.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
"""

SPELLING_VARIANTS = SPELLING_GROUPS.format(occurrences=WORD_OCCURRENCES)
