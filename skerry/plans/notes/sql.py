"""The text processing queries in DuckDB SQL over ``labelled_texts``."""

from skerry.plans.documents.sql import tokenize_sql

_WORDS = tokenize_sql("content")

DEDUPLICATED = r"""
SELECT min(text_id) AS text_id, content, label, count(*) AS copies FROM labelled_texts
WHERE regexp_matches(content, '[^ \t\r\n]') AND regexp_matches(label, '[^ \t\r\n]') GROUP BY content, label
"""

LABEL_AUDIT = """
SELECT dataset, label, count(*) AS examples, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
       count(*) < minimum AS too_few
FROM (SELECT 'texts' AS dataset, label, 1000 AS minimum FROM labelled_texts
      UNION ALL SELECT 'photos', species, 100 FROM flowers WHERE photo_vector IS NOT NULL)
GROUP BY dataset, label, minimum
"""

NORMALIZED = f"""
SELECT text_id, CASE WHEN content IS NOT NULL THEN coalesce(array_to_string({_WORDS}, ' '), '') END AS mapped
FROM labelled_texts
"""

NUMBERED_WORDS = f"""
SELECT text_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS word_no, unnest(words) AS word
FROM (SELECT text_id, {_WORDS} AS words FROM labelled_texts)
"""

SENTIMENT = f"""
WITH feelings(word, weight) AS (
  VALUES ('love', 3), ('great', 2), ('happy', 2), ('good', 1), ('bad', -1), ('sad', -2), ('awful', -2), ('hate', -3)),
matches AS (SELECT text_id, weight FROM ({NUMBERED_WORDS}) JOIN feelings USING (word))
SELECT text_id, count(weight) AS hits, CAST(coalesce(sum(weight), 0) AS BIGINT) AS score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM labelled_texts LEFT JOIN matches USING (text_id) GROUP BY 1
"""
