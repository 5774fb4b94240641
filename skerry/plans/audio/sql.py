"""DuckDB reference queries that validate and reassemble the audio messages in ``topic_messages``."""

WITH_MESSAGES = """
WITH RECURSIVE
texts AS (SELECT seq, received_at, try(decode(payload)) AS text FROM topic_messages WHERE topic = 'audio'),
bodies AS (
  SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body FROM texts),
judged AS (
  SELECT seq, received_at, body ->> 'userId' AS user_id, body ->> 'type' AS kind, body ->> 'data' AS chunk_data,
         body ->> 'order' AS order_text,
         CASE WHEN text IS NULL THEN 'bad_encoding'
              WHEN body IS NULL THEN 'bad_json'
              WHEN user_id IS NULL THEN 'no_user'
              WHEN kind = 'audioChunk' AND NOT coalesce(regexp_full_match(order_text, '[0-9]{1,18}'), false)
                THEN 'bad_order'
              WHEN kind = 'audioChunk' AND chunk_data IS NULL THEN 'no_data' END AS reason
  FROM bodies),
chunks AS MATERIALIZED (
  SELECT user_id, try_cast(order_text AS BIGINT) AS chunk_order, seq, received_at, chunk_data
  FROM judged WHERE reason IS NULL AND kind = 'audioChunk'),
markers AS MATERIALIZED (
  SELECT user_id, seq AS marker_seq, received_at AS marked_at FROM judged WHERE reason IS NULL AND kind = 'endOfStream')
"""

LATEST_CHUNKS = f"""{WITH_MESSAGES}
SELECT user_id, chunk_order, max(seq) AS seq, arg_max(chunk_data, seq) AS chunk_data, count(*) AS copies
FROM chunks GROUP BY 1, 2
"""

_WITH_FIRST_RECORDINGS = f"""{WITH_MESSAGES},
first_markers AS (SELECT user_id, min(marker_seq) AS marker_seq FROM markers GROUP BY 1),
early AS (
  SELECT user_id, chunk_order, max(seq) AS seq, arg_max(chunk_data, seq) AS chunk_data
  FROM chunks JOIN first_markers USING (user_id) WHERE seq < marker_seq GROUP BY 1, 2),
used AS (SELECT * FROM early QUALIFY chunk_order + 1 = row_number() OVER (PARTITION BY user_id ORDER BY chunk_order))
"""

FIRST_RECORDINGS = f"""{_WITH_FIRST_RECORDINGS}
SELECT user_id, marker_seq, count(seq) AS n_chunks,
       coalesce(string_agg(chunk_data, '' ORDER BY chunk_order), '') AS recording
FROM first_markers LEFT JOIN used USING (user_id) GROUP BY 1, 2
"""

STRANDED_CHUNKS = f"""{_WITH_FIRST_RECORDINGS}
SELECT user_id, chunk_order, seq,
       CASE WHEN marker_seq IS NULL THEN 'no_marker' WHEN seq > marker_seq THEN 'after_marker'
            ELSE 'after_gap' END AS reason
FROM (SELECT user_id, chunk_order, max(seq) AS seq FROM chunks GROUP BY 1, 2) LEFT JOIN first_markers USING (user_id)
WHERE seq NOT IN (SELECT seq FROM used)
"""


def _build_consumed_chunks_cte(
    marker_sort_key: str, chunk_sort_key: str, ttl_predicate: str
) -> str:
    """Build a recursive CTE that assigns chunks to markers, one chunk order per step.

    Each chunk matches the next marker that has consumed all lower orders. If several chunks match the
    same marker, only the latest is kept.
    """
    return f"""{WITH_MESSAGES},
takes(user_id, marker_seq, marked_at, chunk_order, seq, chunk_data) AS (
  SELECT *, CAST(-1 AS BIGINT), CAST(NULL AS BIGINT), '' FROM markers
  UNION ALL
  SELECT user_id, marker_seq, marked_at, chunk_order, seq, chunk_data
  FROM (
    SELECT chunk.*, marker.marker_seq, marker.marked_at
    FROM chunks chunk JOIN takes marker
      ON chunk.user_id = marker.user_id AND chunk.chunk_order = marker.chunk_order + 1
     AND {chunk_sort_key} < {marker_sort_key}
    QUALIFY row_number() OVER (PARTITION BY chunk.seq ORDER BY {marker_sort_key}) = 1) chunk
  QUALIFY row_number() OVER (PARTITION BY marker_seq ORDER BY {chunk_sort_key} DESC) = 1 AND {ttl_predicate})
"""


WITH_CONSUMED_CHUNKS = _build_consumed_chunks_cte(
    "marker.marker_seq", "chunk.seq", "true"
)
WITH_CONSUMED_CHUNKS_TTL = _build_consumed_chunks_cte(
    "row(marker.marked_at, marker.marker_seq)",
    "row(chunk.received_at, chunk.seq)",
    "received_at >= marked_at - INTERVAL 1 HOUR",
)
RECORDING = "marker_seq, user_id, count(seq) AS n_chunks, string_agg(chunk_data, '' ORDER BY chunk_order) AS recording"

RECORDINGS_WITH_CARRY_OVER = f"""{WITH_CONSUMED_CHUNKS},
previous AS (SELECT marker_seq, lag(marker_seq) OVER (PARTITION BY user_id ORDER BY marker_seq) AS earlier FROM markers)
SELECT {RECORDING}, count(*) FILTER (seq < earlier) AS carried_over
FROM takes JOIN previous USING (marker_seq) GROUP BY 1, 2
"""
