"""DuckDB SQL for the corpus queries that can be expressed without hashes or sketches."""

_LOWERED = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_HITS = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
     items AS MATERIALIZED (
        SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
     item_windows AS (
        SELECT item_id, unnest([array_to_string(words[n:n + width - 1], ' ')
                                FOR n IN range(1, len(words) - width + 2)]) AS phrase
        FROM items WHERE width > 0),
     doc_words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
     doc_windows AS (
        SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
        FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
              FROM doc_words)
        JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(ahead)),
     hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
              FROM doc_windows JOIN item_windows USING (phrase))
        GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS MATERIALIZED (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
        FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
              FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS parts
                    FROM documents))),
     boilerplate AS (
        SELECT trimmed, true AS goes FROM lines WHERE trimmed <> ''
        GROUP BY trimmed HAVING count(DISTINCT source) >= 5)
SELECT doc_id, source, n_lines, n_lines_removed, length(rest) AS n_chars, rest AS text
FROM (SELECT doc_id, source, count(*) AS n_lines, count(goes) AS n_lines_removed,
             CASE WHEN count(goes) = count(*) THEN ''
                  ELSE string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL) END AS rest
      FROM lines LEFT JOIN boilerplate USING (trimmed)
      GROUP BY doc_id, source)"""
