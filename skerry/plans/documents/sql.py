"""DuckDB SQL for document analysis over ``bucket_objects``, ``topic_messages`` and the entity source tables."""


def tokenize_sql(text_expr: str) -> str:
    """Return a SQL expression that tokenizes ``text_expr`` into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}_]+')"


def _json_object_or_null(text_expr: str) -> str:
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr} END END"


UPLOAD_NOTICES = f"""
WITH envelopes AS (SELECT seq, try(decode(payload)) AS text FROM topic_messages WHERE topic = 'documents'),
encoded AS (SELECT seq, {_json_object_or_null("text")} ->> '$.message.data' AS data FROM envelopes),
unpacked AS (SELECT seq, try(decode(from_base64(data))) AS text FROM encoded),
notices AS (SELECT seq, {_json_object_or_null("text")} AS notice FROM unpacked)
SELECT seq, notice IS NOT NULL AS decoded, notice ->> 'bucket' AS bucket_name, notice ->> 'name' AS object_name,
       notice ->> 'contentType' AS content_type, 'gs://' || bucket_name || '/' || object_name AS object_uri,
       content_type IS NOT DISTINCT FROM 'application/pdf' AS is_pdf
FROM notices
"""

_WITH_SENTENCE_WORDS = rf"""
WITH cut AS (
  SELECT object_id, string_split_regex(regexp_replace(body, '([.!?]) ', '\1' || chr(10), 'g'), '[\r\n]') AS pieces
  FROM bucket_objects),
sentences AS (
  SELECT object_id, generate_subscripts(pieces, 1) AS place, trim(unnest(pieces), ' ' || chr(9)) AS sentence FROM cut),
uses AS (SELECT object_id, place, unnest({tokenize_sql("sentence")}) AS word FROM sentences),
in_body AS (SELECT object_id, word, count(*) AS occurrences FROM uses GROUP BY 1, 2)
"""

_TOP_SENTENCES = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY score DESC, place) AS merit
  FROM scores JOIN sentences USING (object_id, place))
SELECT object_id, count(place) AS n_sentences,
       coalesce(string_agg(sentence, chr(10) ORDER BY place) FILTER (merit <= 3), '') AS summary
FROM bucket_objects LEFT JOIN ranked USING (object_id) GROUP BY 1
"""

SUMMARIES = f"""{_WITH_SENTENCE_WORDS},
in_corpus AS (
  SELECT word, floor(log2((SELECT count(body) FROM bucket_objects) // count(*))) AS rarity FROM in_body GROUP BY 1),
scores AS (
  SELECT object_id, place, sum(occurrences * rarity) / count(*) AS score
  FROM uses JOIN in_body USING (object_id, word) JOIN in_corpus USING (word) GROUP BY 1, 2),
{_TOP_SENTENCES}"""

STANDALONE_SUMMARIES = f"""{_WITH_SENTENCE_WORDS},
scores AS (
  SELECT object_id, place, sum((occurrences - 1) * greatest(length(word) - 3, 0)) / count(*) AS score
  FROM uses JOIN in_body USING (object_id, word) GROUP BY 1, 2),
{_TOP_SENTENCES}"""

MENTIONS = f"""
WITH names(entity_type, parts) AS (
  SELECT 'person', {tokenize_sql("first_name")} || {tokenize_sql("last_name")} FROM employees
  WHERE len({tokenize_sql("first_name")}) > 0 AND len({tokenize_sql("last_name")}) > 0
  UNION SELECT 'organization', {tokenize_sql("dept_name")} FROM departments
  UNION SELECT 'location', {tokenize_sql("start_station_name")} FROM bike_trips),
entities AS (SELECT entity_type, array_to_string(parts, ' ') AS entity, len(parts) AS size FROM names WHERE size > 0),
uses AS (
  SELECT object_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM (SELECT object_id, {tokenize_sql("body")} AS words FROM bucket_objects)),
stretches AS (
  SELECT object_id,
         list(word) OVER (PARTITION BY object_id ORDER BY place
                          ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(size), 0) FROM entities) FOLLOWING) AS ahead
  FROM uses),
phrases AS (SELECT object_id, array_to_string(ahead[:unnest(range(1, len(ahead) + 1))], ' ') AS entity FROM stretches)
SELECT object_id, entity_type, entity, count(*) AS mentions FROM phrases JOIN entities USING (entity) GROUP BY 1, 2, 3
"""
