"""DuckDB equivalents of the parts of the corpus queries expressible in SQL, over ``documents`` and ``pages``."""

_WORDS_CTE = r"""
WITH worded AS (
  SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents)
"""

QUALITY_COUNTS = rf"""{_WORDS_CTE},
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
windows AS (
  SELECT doc_id, place, word, lead(word, 1) OVER following AS second, lead(word, 2) OVER following AS third
  FROM places WINDOW following AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
  SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM windows WHERE third IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1),
repeats AS (SELECT doc_id, count(DISTINCT covered) AS covered FROM repeated GROUP BY 1),
lined AS (
  SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM worded)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

DOCUMENT_AND_SOURCE_SIZES = f"""{_WORDS_CTE}
SELECT doc_id, len(words) AS size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM worded
"""

MATCHING_URL_RULES = """
WITH rules(domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parsed AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL
"""
