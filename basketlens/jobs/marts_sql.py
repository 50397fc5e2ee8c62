"""Reference SQL (DuckDB dialect) for the mart jobs, over tables registered by name.

Money is summed in whole cents and rounded half up with integer arithmetic, the
same exact rule the Spark jobs use.
"""

# Purchase rows with their derived date and product category (reference date 2026-07-01).
PREPARED_PURCHASES_SQL = """
SELECT *,
  CAST(DATE '2026-07-01' - days_since_last_purchase AS DATE) AS purchase_date,
  CASE WHEN items_purchased >= 18 THEN 'Premium Bundle'
       WHEN items_purchased >= 12 THEN 'Smart Bundle'
       WHEN items_purchased >= 8 THEN 'Essentials'
       ELSE 'Basics' END AS product_category
FROM customer_purchases
"""

# Daily revenue mart.
REVENUE_PER_DAY_SQL = f"""
WITH p AS ({PREPARED_PURCHASES_SQL}),
g AS (
  SELECT purchase_date,
         SUM(CAST(round(total_spend * 100) AS BIGINT)) AS s,
         COUNT(*) AS n,
         COUNT(total_spend) AS nv
  FROM p GROUP BY purchase_date)
SELECT purchase_date,
       CAST(CAST(s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS revenue,
       n AS transactions,
       CAST(CAST(CASE WHEN nv > 0 THEN sign(s) * ((2 * abs(s) + nv) // (2 * nv)) END AS DECIMAL(30,0)) * 0.01
              AS DECIMAL(10,2))
         AS avg_order_value
FROM g ORDER BY purchase_date
"""

# Revenue, units and orders per product category.
PRODUCT_TOTALS_SQL = f"""
WITH p AS ({PREPARED_PURCHASES_SQL})
SELECT product_category,
       CAST(CAST(SUM(CAST(round(total_spend * 100) AS BIGINT)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(items_purchased) AS BIGINT) AS units,
       COUNT(*) AS orders
FROM p GROUP BY product_category
"""

# Product mart: the ten categories with the most revenue.
TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_TOTALS_SQL}) ORDER BY revenue DESC, product_category LIMIT 10
"""

# Product mart cut to the two categories with the most revenue.
TOP_PRODUCTS_LIMIT_2_SQL = f"""
SELECT * FROM ({PRODUCT_TOTALS_SQL}) ORDER BY revenue DESC, product_category LIMIT 2
"""

# Customer mart: per-account value, greatest tier and city, and value segment.
CUSTOMER_SEGMENTATION_SQL = """
WITH g AS (
  SELECT customer_id,
         SUM(CAST(round(total_spend * 100) AS BIGINT)) AS s,
         SUM(CAST(round(average_rating * 10000) AS BIGINT)) AS r,
         COUNT(average_rating) AS nr,
         CAST(SUM(items_purchased) AS BIGINT) AS total_items,
         MAX(membership_type) AS membership_type,
         MAX(city) AS city
  FROM customer_purchases GROUP BY customer_id),
k AS (
  SELECT customer_id,
         CAST(CAST(s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(14,2)) AS lifetime_spend,
         CAST(CAST(CASE WHEN nr > 0 THEN sign(r) * ((2 * abs(r) + nr * 100) // (2 * nr * 100)) END
              AS DECIMAL(30,0)) * 0.01 AS DECIMAL(4,2)) AS avg_rating,
         total_items, membership_type, city
  FROM g)
SELECT *,
       CASE WHEN lifetime_spend >= 2000 THEN 'High Value'
            WHEN lifetime_spend >= 900 THEN 'Mid Value'
            ELSE 'Low Value' END AS segment
FROM k ORDER BY lifetime_spend DESC NULLS LAST, customer_id
"""
