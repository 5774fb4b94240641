"""DuckDB reference queries over the raw ``crimes`` table for the expected contents of the incident tables."""

INCIDENTS_WITH_MONTH = (
    "SELECT *, CAST(strftime(occurred_at, '%Y%m') AS INTEGER) AS part_month FROM crimes"
)

PARTITION_CONTENTS = f"""
SELECT part_month, count(*) AS total_rows, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM ({INCIDENTS_WITH_MONTH}) GROUP BY 1
"""

INCIDENTS_AT_TIMESTAMP = (
    "SELECT * FROM crimes WHERE occurred_at = TIMESTAMP '2006-02-14 04:15:00'"
)

INCIDENTS_OF_TYPE_AT_TIMESTAMP = (
    f"{INCIDENTS_AT_TIMESTAMP} AND primary_type = 'INTIMIDATION'"
)
