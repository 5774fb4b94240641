"""DuckDB SQL for serving model predictions and evaluation metrics over ``flights_raw``."""

from skerry.plans.flights.sql import WITH_FLIGHTS

_WITH_SCORES = f"""{WITH_FLIGHTS},
labelled AS (
  SELECT flight_id, CASE WHEN arr_delay < 15 THEN 'ontime' ELSE 'late' END AS ontime, dep_delay, taxi_out, distance
  FROM completed),
scored AS (
  SELECT *, -7.125 + 0.25 * dep_delay + 0.25 * taxi_out - distance / 2048 AS z,
         CASE WHEN z > 0 THEN 'late' WHEN z <= 0 THEN 'ontime' END AS predicted_ontime
  FROM labelled),
examples AS (SELECT * FROM scored WHERE z IS NOT NULL)
"""

TRAINING_SET = f"{_WITH_SCORES} SELECT * FROM labelled"

SERVING_PREDICTIONS = f"""{_WITH_SCORES}
SELECT flight_id, dep_delay, taxi_out, distance, 1 / (1 + exp(-z)) AS prob_late, predicted_ontime FROM scored
"""

_CONFUSION_COUNTS = " UNION ALL ".join(f"""
    SELECT '{positive_label}' AS positive_label,
           count(*) FILTER (ontime = '{positive_label}' AND predicted_ontime = '{positive_label}') AS tp,
           count(*) FILTER (ontime <> '{positive_label}' AND predicted_ontime = '{positive_label}') AS fp,
           count(*) FILTER (ontime = '{positive_label}' AND predicted_ontime <> '{positive_label}') AS fn,
           count(*) FILTER (ontime <> '{positive_label}' AND predicted_ontime <> '{positive_label}') AS tn
    FROM examples
    """ for positive_label in ("late", "ontime"))

SERVING_BINARY_METRICS = f"""{_WITH_SCORES}
SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM ({_CONFUSION_COUNTS})
"""

SERVING_RANKING_METRICS = f"""{_WITH_SCORES},
ranked AS (
  SELECT ontime = 'late' AS late, z, rank() OVER (ORDER BY z) + (count(*) OVER (PARTITION BY z) - 1) / 2 AS mid_rank
  FROM examples)
SELECT count(*) FILTER (late) AS late_rows, count(*) FILTER (NOT late) AS ontime_rows,
       (sum(mid_rank) FILTER (late) - late_rows * (late_rows + 1) / 2) / nullif(late_rows * ontime_rows, 0) AS roc_auc,
       avg(-ln(greatest(1 / (1 + exp(CASE WHEN late THEN -z ELSE z END)), 1e-15))) AS log_loss
FROM ranked
"""

BAND_CONFUSION = f"""{WITH_FLIGHTS},
forecasts AS (
  SELECT CASE WHEN arr_delay < 0 THEN 'early' WHEN arr_delay < 15 THEN 'ontime' ELSE 'late' END AS actual_band,
         CASE WHEN dep_delay < 0 THEN 'early' WHEN dep_delay < 15 THEN 'ontime' ELSE 'late' END AS predicted_band,
         flight_id
  FROM completed WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL),
cells AS (
  SELECT actual_band, unnest(['early', 'ontime', 'late']) AS predicted_band
  FROM (SELECT unnest(['early', 'ontime', 'late']) AS actual_band))
SELECT actual_band, predicted_band, count(flight_id) AS flights
FROM cells LEFT JOIN forecasts USING (actual_band, predicted_band) GROUP BY 1, 2
"""

BAND_CLASS_REPORT = f"""
WITH matrix AS ({BAND_CONFUSION}),
totals AS (
  SELECT actual_band AS band, flights AS hits,
         (SELECT sum(flights) FROM matrix WHERE actual_band = cell.actual_band) AS support,
         (SELECT sum(flights) FROM matrix WHERE predicted_band = cell.actual_band) AS called
  FROM matrix cell WHERE actual_band = predicted_band),
scores AS (
  SELECT band, CAST(support AS BIGINT) AS support, coalesce(hits / nullif(called, 0), 0) AS precision_score,
         coalesce(hits / nullif(support, 0), 0) AS recall_score,
         coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
  FROM totals)
SELECT * FROM scores
UNION ALL
SELECT 'macro', CAST(sum(support) AS BIGINT), avg(precision_score), avg(recall_score), avg(f1_score) FROM scores
"""
