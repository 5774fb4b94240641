"""DuckDB reference queries that compute the streaming jobs' expected results over the full tables."""

from skerry.plans.audio.sql import (
    RECORDING,
    WITH_CONSUMED_CHUNKS_TTL,
    WITH_MESSAGES,
    WITH_CONSUMED_CHUNKS,
)
from skerry.plans.documents.sql import (
    STANDALONE_SUMMARIES,
    UPLOAD_NOTICES,
    tokenize_sql,
)
from skerry.plans.flights.sql import COUNTS, MEAN_DELAY, RATE, WITH_FLIGHTS

ROUTED_MESSAGES = f"""{WITH_MESSAGES}
SELECT seq,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN kind = 'audioChunk' THEN 'chunk'
            WHEN kind = 'endOfStream' THEN 'end' ELSE 'ignored' END AS outcome,
       reason, CASE WHEN reason IS NULL THEN user_id END AS user_id,
       CASE WHEN outcome = 'chunk' THEN try_cast(order_text AS BIGINT) END AS chunk_order,
       CASE WHEN outcome = 'chunk' THEN chunk_data END AS chunk_data
FROM judged
"""

RECORDINGS = f"{WITH_CONSUMED_CHUNKS} SELECT {RECORDING} FROM takes GROUP BY 1, 2"

RECORDINGS_WITHIN_AN_HOUR = (
    f"{WITH_CONSUMED_CHUNKS_TTL} SELECT {RECORDING} FROM takes GROUP BY 1, 2"
)

BUFFERED_CHUNKS = f"""{WITH_CONSUMED_CHUNKS}
SELECT user_id, chunk_order, max(seq) AS seq, arg_max(chunk_data, seq) AS chunk_data
FROM chunks GROUP BY 1, 2 HAVING max(chunks.seq) NOT IN (SELECT seq FROM takes WHERE seq IS NOT NULL)
"""

UPLOAD_SUMMARIES = f"""
SELECT seq,
       CASE WHEN NOT decoded THEN 'malformed' WHEN NOT is_pdf THEN 'not_pdf'
            WHEN stored.object_id IS NULL THEN 'not_found' ELSE 'summarized' END AS outcome,
       CASE WHEN is_pdf THEN stored.object_id END AS object_id, CASE WHEN is_pdf THEN summary END AS summary
FROM ({UPLOAD_NOTICES})
LEFT JOIN (SELECT bucket_name, object_name, min(object_id) AS object_id FROM bucket_objects GROUP BY 1, 2) stored
  USING (bucket_name, object_name)
LEFT JOIN ({STANDALONE_SUMMARIES}) USING (object_id)
"""

NOTE_WORD_COUNTS = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({tokenize_sql("content")}) AS word FROM labelled_texts) GROUP BY 1
"""

DAILY_CARRIER_PUNCTUALITY = f"""{WITH_FLIGHTS}
SELECT fl_date, unique_carrier, {COUNTS}, {RATE}, {MEAN_DELAY} FROM flights GROUP BY 1, 2
"""
