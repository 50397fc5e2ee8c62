"""Reference SQL (DuckDB dialect) for the writing jobs' returned results."""

from basketlens.jobs.marts_sql import CUSTOMER_SEGMENTATION_SQL, PREPARED_PURCHASES_SQL
from basketlens.jobs.raw_sql import INGEST_PURCHASES_SQL, TYPED_LINES_SQL

_C = "CAST(round(total_spend * 100) AS BIGINT)"

# Strict ingestion result: cleaned rows of passing files.
INGEST_PURCHASES_RESULT_SQL = INGEST_PURCHASES_SQL

# Cleaned export rows followed by the generated purchase rows.
COMBINE_SOURCES_SQL = f"""
SELECT * FROM ({INGEST_PURCHASES_SQL})
UNION ALL
SELECT * FROM customer_purchases WHERE data_source = 'generated'
"""

# One summary row per mart: row count and revenue total.
BUILD_MARTS_SQL = f"""
WITH p AS ({PREPARED_PURCHASES_SQL}),
d AS (SELECT purchase_date, sum({_C}) AS s FROM p GROUP BY ALL),
t AS (SELECT product_category, sum({_C}) AS s FROM p GROUP BY ALL ORDER BY s DESC, product_category LIMIT 10),
c AS (SELECT customer_id, sum({_C}) AS s FROM p GROUP BY ALL)
SELECT 'revenue_per_day' AS mart, count(*) AS rows, CAST(CAST(sum(s) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS revenue FROM d
UNION ALL SELECT 'top_products', count(*), CAST(CAST(sum(s) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) FROM t
UNION ALL SELECT 'customer_segmentation', count(*), CAST(CAST(sum(s) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) FROM c
"""

# The customer mart as exported to CSV and read back.
EXPORT_MARTS_CSV_SQL = CUSTOMER_SEGMENTATION_SQL

# The purchase table as saved to CSV and read back.
PURCHASE_CSV_DATASET_SQL = "SELECT * FROM customer_purchases"

# Rows removed and kept when three accounts are erased.
_ERASED = "coalesce(customer_id IN (1000, 1042, 2051), false)"
ERASE_CUSTOMERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {_ERASED}) AS rows_removed, "
    f"count(*) FILTER (WHERE NOT {_ERASED}) AS rows_kept FROM ({source})"
    for name, source in {"customer_purchases": "SELECT * FROM customer_purchases", "purchase_raw": TYPED_LINES_SQL,
                         "segment_snapshot": "SELECT * FROM segment_snapshot"}.items())

# Mart rows stored and set aside; the daily mart's null date, values too large and texts too long don't fit.
PUBLISH_MARTS_SQL = f"""
WITH p AS ({PREPARED_PURCHASES_SQL}),
d AS (SELECT purchase_date IS NULL OR sum({_C}) >= 1e14 OR abs(avg(total_spend)) >= 1e8 AS bad FROM p GROUP BY purchase_date),
t AS (SELECT product_category IS NULL AS bad FROM p GROUP BY product_category),
c AS (SELECT customer_id IS NULL OR sum({_C}) >= 1e14 OR coalesce(round(avg(average_rating), 2) >= 100, false)
             OR coalesce(length(max(membership_type)) > 32, false) OR coalesce(length(max(city)) > 64, false) AS bad
      FROM p GROUP BY customer_id)
SELECT 'revenue_per_day' AS table_name, count(*) FILTER (WHERE NOT coalesce(bad, false)) AS rows, count(*) FILTER (WHERE bad) AS rejected FROM d
UNION ALL SELECT 'top_products', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM t
UNION ALL SELECT 'customer_segmentation', count(*) FILTER (WHERE NOT coalesce(bad, false)), count(*) FILTER (WHERE bad) FROM c
"""

# The customer mart of the purchases and the ingested exports, without three erased accounts.
REFRESH_MARTS_INCREMENTALLY_SQL = CUSTOMER_SEGMENTATION_SQL.replace("FROM customer_purchases", f"""FROM (
  SELECT * FROM customer_purchases UNION ALL SELECT * FROM ({INGEST_PURCHASES_SQL}))
  WHERE customer_id NOT IN (1000, 1042, 2051)""")

# The ingested exports as if those received in June 2026 had never landed.
WITHDRAW_EXPORT_FILES_SQL = INGEST_PURCHASES_SQL.replace("WHERE passed)", """WHERE passed
  AND file_id NOT IN (SELECT file_id FROM landed_files
                      WHERE received_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'))""")
