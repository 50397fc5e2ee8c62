"""Reference SQL (DuckDB dialect) for the analysis jobs over the purchase table.

Sums of money are exact in cents; means that are doubles divide exact integer
sums, so both engines produce the same bits.
"""

from basketlens.jobs.marts_sql import CUSTOMER_SEGMENTATION_SQL, PREPARED_PURCHASES_SQL

_C = "CAST(round(total_spend * 100) AS BIGINT)"


def _money(x, p=18):
    return f"CAST(CAST({x} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({p},2))"


def _half_up(s, n):
    return f"(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) END)"


def _mean(col, k):
    scale = 10 ** k
    return (f"(CASE WHEN count({col}) > 0 THEN CAST(sum(CAST(round({col} * {scale}) AS BIGINT)) AS DOUBLE)"
            f" / CAST(count({col}) AS DOUBLE) / {float(scale)} END)")


def _sd(col, k):
    scale = 10 ** k
    x = f"CAST(round({col} * {scale}) AS HUGEINT)"
    return (f"(CASE WHEN count({col}) > 1 THEN sqrt(CAST(count({col}) * sum({x} * {x}) - sum({x}) * sum({x}) AS DOUBLE)"
            f" / CAST(count({col}) * (count({col}) - 1) AS DOUBLE)) / {float(scale)} END)")


def _ratio(a, b):
    return f"(CASE WHEN CAST({b} AS DOUBLE) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


_DATED = ("SELECT customer_id, CAST(DATE '2026-07-01' - days_since_last_purchase AS DATE) AS purchase_date, "
          f"{_C} AS c, total_spend FROM customer_purchases WHERE days_since_last_purchase IS NOT NULL")

_CATEGORY = ("CASE WHEN items_purchased >= 18 THEN 'Premium Bundle' WHEN items_purchased >= 12 THEN 'Smart Bundle' "
             "WHEN items_purchased >= 8 THEN 'Essentials' ELSE 'Basics' END")

_CUSTOMERS = f"SELECT * FROM ({CUSTOMER_SEGMENTATION_SQL})"

# One copy of each distinct purchase row.
DEDUPLICATE_PURCHASES_SQL = "SELECT DISTINCT * FROM customer_purchases"

# Purchase rows occurring twice or more, with their number of copies.
DUPLICATE_ROW_GROUPS_SQL = "SELECT *, count(*) AS copies FROM customer_purchases GROUP BY ALL HAVING count(*) >= 2"

# Accounts per mart tier and each tier's percentage.
MEMBERSHIP_MIX_SQL = f"""
WITH g AS (SELECT membership_type, count(*) AS customers FROM ({_CUSTOMERS}) WHERE membership_type IS NOT NULL
           GROUP BY membership_type),
t AS (SELECT sum(customers) AS total FROM g)
SELECT membership_type, customers, CAST({_half_up('customers * 1000', 'total')} AS DOUBLE) / 10.0 AS pct
FROM g, t ORDER BY customers DESC, membership_type
"""

# Mean lifetime spend per mart tier.
SPEND_BY_MEMBERSHIP_SQL = f"""
SELECT membership_type, {_mean('lifetime_spend', 2)} AS avg_lifetime_spend
FROM ({_CUSTOMERS}) WHERE membership_type IS NOT NULL GROUP BY membership_type
ORDER BY avg_lifetime_spend, membership_type
"""

# Twenty-bin histogram of mean account ratings per tier, shared edges, empty bins included.
RATING_HISTOGRAM_SQL = f"""
WITH r AS (SELECT membership_type, CAST(avg_rating AS DOUBLE) AS x FROM ({_CUSTOMERS})
           WHERE avg_rating IS NOT NULL AND membership_type IS NOT NULL),
e0 AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
e AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM e0 WHERE lo IS NOT NULL),
p AS (SELECT lo, (hi - lo) / 20 AS w FROM e),
b AS (SELECT membership_type,
             list_sum(list_transform(range(1, 20), lambda i: CAST(x >= lo + CAST(i AS DOUBLE) * w AS INTEGER))) AS bin
      FROM r, p),
c AS (SELECT membership_type, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT DISTINCT membership_type, CAST(i AS INTEGER) AS bin FROM r, range(0, 20) t(i))
SELECT grid.membership_type, grid.bin, lo + CAST(grid.bin AS DOUBLE) * w AS bin_low,
       lo + CAST(grid.bin + 1 AS DOUBLE) * w AS bin_high, CAST(coalesce(n, 0) AS BIGINT) AS customers
FROM grid CROSS JOIN p LEFT JOIN c ON grid.membership_type = c.membership_type AND grid.bin = c.bin
"""

# Rows and accounts per data source.
ROW_COUNTS_BY_SOURCE_SQL = """
SELECT data_source, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM customer_purchases GROUP BY data_source
"""

_DAILY = f"""
SELECT purchase_date, {_money('sum(' + _C + ')')} AS revenue
FROM ({PREPARED_PURCHASES_SQL}) WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""

# Seven-row centred rolling mean of daily revenue.
ROLLING_REVENUE_7_SQL = f"""
SELECT purchase_date, revenue,
       CASE WHEN count(revenue) OVER w = 7 THEN CAST(sum(revenue) OVER w AS DOUBLE) / 7.0 END AS rolling_avg
FROM ({_DAILY})
WINDOW w AS (ORDER BY purchase_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

# The five accounts with the highest lifetime spend.
MART_PREVIEW_SQL = f"{_CUSTOMERS} ORDER BY lifetime_spend DESC NULLS LAST, customer_id LIMIT 5"

# Accounts by value segment and tier.
SEGMENT_TIER_MATRIX_SQL = f"""
WITH g AS (SELECT segment, membership_type, count(*) AS customers, {_mean('lifetime_spend', 2)} AS avg_lifetime_spend
           FROM ({_CUSTOMERS}) GROUP BY segment, membership_type)
SELECT segment, membership_type, customers, avg_lifetime_spend,
       {_ratio('customers', 'sum(customers) OVER (PARTITION BY segment)')} AS share_of_segment
FROM g
"""

# Daily revenue per row tier.
REVENUE_PER_DAY_BY_TIER_SQL = f"""
WITH d AS (SELECT CAST(DATE '2026-07-01' - days_since_last_purchase AS DATE) AS purchase_date, membership_type,
                  {_C} AS c FROM customer_purchases WHERE days_since_last_purchase IS NOT NULL),
g AS (SELECT purchase_date, membership_type, sum(c) AS s, count(*) AS orders FROM d GROUP BY ALL)
SELECT purchase_date, membership_type, {_money('s')} AS revenue, orders,
       {_money(_half_up('s', 'orders'), 10)} AS avg_order_value
FROM g
"""

# Revenue per city and product category.
REVENUE_BY_CITY_CATEGORY_SQL = f"""
WITH g AS (SELECT city, {_CATEGORY} AS product_category, sum({_C}) AS s,
                  CAST(sum(items_purchased) AS BIGINT) AS units, count(*) AS orders
           FROM customer_purchases GROUP BY ALL)
SELECT city, product_category, {_money('s')} AS revenue, units, orders,
       {_ratio('s', 'sum(s) OVER (PARTITION BY city)')} AS share_of_city
FROM g
"""

# Revenue cube over tier, category and city.
REVENUE_CUBE_SQL = f"""
WITH p AS (SELECT membership_type, {_CATEGORY} AS product_category, city, {_C} AS c FROM customer_purchases)
SELECT membership_type, product_category, city,
       CAST(grouping(membership_type, product_category, city) AS INTEGER) AS grouping_id,
       {_money('sum(c)')} AS revenue, count(*) AS orders
FROM p GROUP BY CUBE (membership_type, product_category, city)
"""

# Satisfaction mix per tier.
SATISFACTION_SHARE_BY_TIER_SQL = f"""
WITH g AS (SELECT membership_type, satisfaction_level, count(*) AS orders FROM customer_purchases GROUP BY ALL)
SELECT membership_type, satisfaction_level, orders,
       {_ratio('orders', 'sum(orders) OVER (PARTITION BY membership_type)')} AS share
FROM g
"""

# Discounted versus full-price orders per tier.
DISCOUNT_EFFECT_BY_TIER_SQL = f"""
SELECT membership_type, discount_applied, count(*) AS orders,
       {_money(_half_up('sum(' + _C + ')', 'count(total_spend)'), 10)} AS avg_order_value,
       {_mean('items_purchased', 0)} AS avg_items,
       {_mean('average_rating', 4)} AS avg_rating
FROM customer_purchases GROUP BY membership_type, discount_applied
"""

# Orders and spend per gender and age band.
SPEND_BY_GENDER_AGE_BAND_SQL = f"""
WITH g AS (SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS orders,
                  sum({_C}) AS s FROM customer_purchases GROUP BY ALL)
SELECT gender, age_band, orders, {_money('s')} AS revenue, {_money(_half_up('s', 'orders'), 10)} AS avg_order_value
FROM g
"""

# The ten accounts with the highest spend in each city.
TOP_CUSTOMERS_PER_CITY_SQL = f"""
WITH g AS (SELECT city, customer_id, sum({_C}) AS s, count(*) AS orders
           FROM customer_purchases WHERE city IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY s DESC NULLS LAST, customer_id) AS rank FROM g)
SELECT city, CAST(rank AS INTEGER) AS rank, customer_id, {_money('s')} AS spend, orders FROM r WHERE rank <= 10
"""

# Distribution of accounts by row count.
CUSTOMER_ORDER_FREQUENCY_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS orders_per_customer, sum({_C}) AS s FROM customer_purchases GROUP BY ALL)
SELECT orders_per_customer, count(*) AS customers, {_money('sum(s)', 20)} AS revenue FROM c GROUP BY ALL
"""

# The twenty accounts with the most rows and their shares.
CUSTOMER_CONCENTRATION_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS orders, sum({_C}) AS s FROM customer_purchases GROUP BY ALL),
t AS (SELECT count(*) AS n, sum({_C}) AS total FROM customer_purchases),
r AS (SELECT *, row_number() OVER (ORDER BY orders DESC, customer_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, orders, {_money('s', 20)} AS spend,
       {_ratio('orders', 'n')} AS share_of_orders, {_ratio('s', 'total')} AS share_of_revenue
FROM r, t WHERE rank <= 20
"""

# Accounts whose rows disagree on tier or city.
CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
WITH g AS (SELECT customer_id, count(*) AS rows,
                  list_sort(coalesce(list(DISTINCT membership_type) FILTER (WHERE membership_type IS NOT NULL), [])) AS tiers,
                  list_sort(coalesce(list(DISTINCT city) FILTER (WHERE city IS NOT NULL), [])) AS cities
           FROM customer_purchases GROUP BY customer_id)
SELECT * FROM g WHERE len(tiers) >= 2 OR len(cities) >= 2
"""

# Running total of daily revenue.
CUMULATIVE_REVENUE_SQL = f"""
WITH g AS (SELECT purchase_date, sum(c) AS s FROM ({_DATED}) GROUP BY ALL)
SELECT purchase_date, {_money('s')} AS revenue,
       {_money('sum(s) OVER (ORDER BY purchase_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 20)}
         AS cumulative_revenue
FROM g
"""

# Daily revenue change against the previous date with purchases.
REVENUE_DAY_OVER_DAY_SQL = f"""
WITH g AS (SELECT purchase_date, sum(c) AS s FROM ({_DATED}) GROUP BY ALL),
l AS (SELECT purchase_date, s, lag(purchase_date) OVER (ORDER BY purchase_date) AS prev_date,
             lag(s) OVER (ORDER BY purchase_date) AS p FROM g)
SELECT purchase_date, {_money('s')} AS revenue, prev_date, {_money('p')} AS prev_revenue,
       {_money('s - p')} AS change, {_ratio('(s - p) * 100', 'p')} AS pct_change
FROM l
"""

# Revenue per calendar week.
WEEKLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, {_money('sum(c)')} AS revenue,
       count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM ({_DATED}) GROUP BY ALL
"""

# Revenue per calendar month.
MONTHLY_REVENUE_SQL = f"""
WITH g AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, sum(c) AS s,
                  count(*) AS orders, count(DISTINCT customer_id) AS customers
           FROM ({_DATED}) GROUP BY ALL)
SELECT month_start, {_money('s')} AS revenue, orders, customers,
       {_money(_half_up('s', 'orders'), 10)} AS avg_order_value
FROM g
"""

# Orders, customers and revenue per week of recency.
RECENCY_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(days_since_last_purchase / 7) AS INTEGER) AS weeks_ago, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, {_money('sum(' + _C + ')')} AS revenue
FROM customer_purchases GROUP BY ALL
"""

# Accounts grouped by the week of their first purchase.
FIRST_PURCHASE_COHORTS_SQL = f"""
WITH c AS (SELECT customer_id, min(purchase_date) AS first_date, count(*) AS orders, sum(c) AS s
           FROM ({_DATED}) GROUP BY customer_id)
SELECT CAST(date_trunc('week', first_date) AS DATE) AS cohort_week, count(*) AS customers,
       CAST(sum(orders) AS BIGINT) AS orders, {_money('sum(s)', 20)} AS revenue
FROM c GROUP BY ALL
"""

# Per-tier profile of the seed-export rows.
TIER_PROFILE_FROM_SEED_SQL = f"""
SELECT membership_type, count(*) AS rows,
       {_mean('total_spend', 2)} AS spend_mean, {_sd('total_spend', 2)} AS spend_sd,
       {_mean('items_purchased', 0)} AS items_mean, {_sd('items_purchased', 0)} AS items_sd,
       {_ratio('count(*) FILTER (WHERE discount_applied)', 'count(*)')} AS discount_rate,
       {_ratio("count(*) FILTER (WHERE satisfaction_level = 'Satisfied')", 'count(*)')} AS satisfied_share,
       {_ratio("count(*) FILTER (WHERE satisfaction_level = 'Neutral')", 'count(*)')} AS neutral_share,
       {_ratio("count(*) FILTER (WHERE satisfaction_level = 'Unsatisfied')", 'count(*)')} AS unsatisfied_share
FROM customer_purchases
WHERE data_source = 'kaggle' AND membership_type IN ('Gold', 'Silver', 'Bronze')
GROUP BY membership_type
"""


def _side(src):
    on = f"data_source = '{src}'"

    def pick(c):
        return f"(CASE WHEN {on} THEN {c} END)"

    return {
        "spend_mean": _mean(pick("total_spend"), 2),
        "items_mean": _mean(pick("items_purchased"), 0),
        "rating_mean": _mean(pick("average_rating"), 4),
        "age_mean": _mean(pick("age"), 0),
        "discount_rate": _ratio(f"count(*) FILTER (WHERE {on} AND discount_applied)", f"count(*) FILTER (WHERE {on})"),
        "satisfied_share": _ratio(f"count(*) FILTER (WHERE {on} AND satisfaction_level = 'Satisfied')",
                                  f"count(*) FILTER (WHERE {on})"),
    }


_SEED, _GEN = _side("kaggle"), _side("generated")

# Generated rows compared with seed-export rows per tier and metric.
SOURCE_PROFILE_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT membership_type, '{m}' AS metric, {_SEED[m]} AS seed_value, {_GEN[m]} AS generated_value, "
    f"{_GEN[m]} - {_SEED[m]} AS difference FROM customer_purchases "
    f"WHERE membership_type IN ('Gold', 'Silver', 'Bronze') GROUP BY membership_type"
    for m in _SEED)

# Rows with an extreme order value for their tier.
SPEND_OUTLIERS_BY_TIER_SQL = f"""
WITH s AS (SELECT membership_type, {_mean('total_spend', 2)} AS tier_mean, {_sd('total_spend', 2)} AS tier_sd
           FROM customer_purchases GROUP BY membership_type),
j AS (SELECT p.*, s.tier_mean, s.tier_sd, (p.total_spend - s.tier_mean) / s.tier_sd AS z
      FROM customer_purchases p JOIN s ON p.membership_type IS NOT DISTINCT FROM s.membership_type
      WHERE s.tier_sd IS NOT NULL AND s.tier_sd <> 0)
SELECT * FROM j WHERE abs(z) > 3
"""

_MARTS = f"""
d AS (SELECT purchase_date, sum({_C}) AS s FROM ({PREPARED_PURCHASES_SQL}) GROUP BY ALL),
pr AS (SELECT product_category, sum({_C}) AS s FROM ({PREPARED_PURCHASES_SQL}) GROUP BY ALL
       ORDER BY s DESC, product_category LIMIT 10),
cu AS (SELECT customer_id, sum({_C}) AS s FROM customer_purchases GROUP BY ALL)
"""

# Revenue totals of the purchases and the three marts.
REVENUE_RECONCILIATION_SQL = f"""
WITH {_MARTS},
t AS (SELECT (SELECT sum({_C}) FROM customer_purchases) AS a, (SELECT sum(s) FROM d) AS b,
             (SELECT sum(s) FROM pr) AS c, (SELECT sum(s) FROM cu) AS e)
SELECT {_money('a', 20)} AS purchases_total, {_money('b', 20)} AS daily_total,
       {_money('c', 20)} AS product_total, {_money('e', 20)} AS customer_total,
       coalesce(a = b AND a = c AND a = e, false) AS agree
FROM t
"""

# Mart rows the stored database schema would reject.
MART_CONFORMANCE_VIOLATIONS_SQL = f"""
WITH rpd AS (SELECT purchase_date AS k, CAST(CAST(s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(30,2)) AS revenue,
                    n AS transactions, {_half_up('s', 'nv')} AS aov_c
             FROM (SELECT purchase_date, sum({_C}) AS s, count(*) AS n, count(total_spend) AS nv
                   FROM ({PREPARED_PURCHASES_SQL}) GROUP BY ALL)),
tp AS (SELECT product_category AS k, CAST(CAST(s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(30,2)) AS revenue, orders
       FROM (SELECT product_category, sum({_C}) AS s, count(*) AS orders FROM ({PREPARED_PURCHASES_SQL})
             GROUP BY ALL ORDER BY s DESC, product_category LIMIT 10)),
cs AS (SELECT customer_id AS k, lifetime_spend, avg_rating, membership_type, city, segment FROM ({_CUSTOMERS}))
SELECT 'revenue_per_day' AS table_name, CAST(k AS VARCHAR) AS key_text, 'null_key' AS problem FROM rpd WHERE k IS NULL
UNION ALL SELECT 'revenue_per_day', CAST(k AS VARCHAR), 'overflow:revenue' FROM rpd WHERE abs(revenue) >= 1000000000000
UNION ALL SELECT 'revenue_per_day', CAST(k AS VARCHAR), 'overflow:transactions' FROM rpd WHERE transactions > 2147483647
UNION ALL SELECT 'revenue_per_day', CAST(k AS VARCHAR), 'overflow:avg_order_value' FROM rpd WHERE abs(aov_c) >= 10000000000
UNION ALL SELECT 'top_products', k, 'null_key' FROM tp WHERE k IS NULL
UNION ALL SELECT 'top_products', k, 'too_long:product_category' FROM tp WHERE length(k) > 64
UNION ALL SELECT 'top_products', k, 'overflow:orders' FROM tp WHERE orders > 2147483647
UNION ALL SELECT 'customer_segmentation', CAST(k AS VARCHAR), 'null_key' FROM cs WHERE k IS NULL
UNION ALL SELECT 'customer_segmentation', CAST(k AS VARCHAR), 'overflow:lifetime_spend' FROM cs WHERE abs(lifetime_spend) >= 1000000000000
UNION ALL SELECT 'customer_segmentation', CAST(k AS VARCHAR), 'overflow:avg_rating' FROM cs WHERE abs(avg_rating) >= 100
UNION ALL SELECT 'customer_segmentation', CAST(k AS VARCHAR), 'too_long:membership_type' FROM cs WHERE length(membership_type) > 32
UNION ALL SELECT 'customer_segmentation', CAST(k AS VARCHAR), 'too_long:city' FROM cs WHERE length(city) > 64
UNION ALL SELECT 'customer_segmentation', CAST(k AS VARCHAR), 'too_long:segment' FROM cs WHERE length(segment) > 32
"""

_SEGMENTS = f"SELECT customer_id, lifetime_spend, avg_rating, total_items, membership_type, city, segment FROM ({_CUSTOMERS})"

# The snapshot merged with freshly computed segments.
UPSERT_SEGMENT_SNAPSHOT_SQL = f"""
WITH n AS ({_SEGMENTS})
SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS published_at FROM n
UNION ALL
SELECT customer_id, lifetime_spend, avg_rating, total_items, membership_type, city, segment, published_at
FROM segment_snapshot WHERE customer_id NOT IN (SELECT customer_id FROM n)
"""

# Accounts new, gone or moved between segments since the snapshot.
SEGMENT_CHANGES_SQL = f"""
WITH n AS ({_SEGMENTS}),
j AS (SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
             CASE WHEN o.customer_id IS NULL THEN 'new' WHEN n.customer_id IS NULL THEN 'gone'
                  WHEN o.segment IS DISTINCT FROM n.segment THEN 'moved' END AS change,
             o.segment AS old_segment, n.segment AS new_segment,
             CAST(o.lifetime_spend AS DECIMAL(14,2)) AS old_spend, CAST(n.lifetime_spend AS DECIMAL(14,2)) AS new_spend
      FROM segment_snapshot o FULL OUTER JOIN n ON o.customer_id = n.customer_id)
SELECT * FROM j WHERE change IS NOT NULL
"""

# Versioned segment history after this run.
SEGMENT_HISTORY_SCD2_SQL = f"""
WITH n AS ({_SEGMENTS}),
j AS (SELECT o.customer_id AS oid, n.customer_id AS nid, o.*, n.lifetime_spend AS n_ls, n.avg_rating AS n_ar,
             n.total_items AS n_ti, n.membership_type AS n_mt, n.city AS n_c, n.segment AS n_s,
             (o.segment IS DISTINCT FROM n.segment OR o.membership_type IS DISTINCT FROM n.membership_type
              OR o.city IS DISTINCT FROM n.city) AS differs
      FROM segment_snapshot o FULL OUTER JOIN n ON o.customer_id = n.customer_id),
t AS (SELECT TIMESTAMPTZ '2026-07-01 00:00:00+00' AS rt)
SELECT oid AS customer_id, lifetime_spend, avg_rating, total_items, membership_type, city, segment,
       published_at AS valid_from, CASE WHEN nid IS NOT NULL AND differs THEN rt END AS valid_to,
       NOT (nid IS NOT NULL AND differs) AS is_current
FROM j, t WHERE oid IS NOT NULL
UNION ALL
SELECT nid, n_ls, n_ar, n_ti, n_mt, n_c, n_s, rt, CAST(NULL AS TIMESTAMPTZ), true
FROM j, t WHERE nid IS NOT NULL AND (oid IS NULL OR differs)
"""

# Files that landed long after their extract date.
LATE_FILES_SQL = """
SELECT file_id, file_name, extract_date, received_at,
       CAST(epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', extract_date) AS BIGINT) * 86400000000
            AS DOUBLE) / 3600000000.0 AS delay_hours
FROM landed_files
WHERE CAST(epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', extract_date) AS BIGINT) * 86400000000
           AS DOUBLE) / 3600000000.0 > 48.0
"""

# Files that exactly repeat an earlier file.
REDELIVERED_FILES_SQL = """
WITH c AS (SELECT file_id, count(*) AS lines,
                  list(struct_pack(line_no, customer_id, gender, age, city, membership_type, total_spend,
                       items_purchased, average_rating, discount_applied, days_since_last_purchase,
                       satisfaction_level) ORDER BY line_no) AS content
           FROM purchase_raw GROUP BY file_id),
f AS (SELECT f.file_id, f.header, f.received_at, c.lines, c.content FROM landed_files f JOIN c USING (file_id)),
r AS (SELECT file_id, lines,
             first_value(file_id) OVER (PARTITION BY header, content ORDER BY received_at, file_id) AS original_file_id
      FROM f)
SELECT file_id, original_file_id, lines FROM r WHERE file_id <> original_file_id
"""

# Accounts of each first-purchase week that have a purchase in each later week.
COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', purchase_date) AS DATE) AS week FROM ({_DATED})),
f AS (SELECT customer_id, min(week) AS cohort_week FROM w GROUP BY customer_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM w JOIN f USING (customer_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

# Accounts scored by the share of accounts that are strictly worse.
RFM_SCORES_SQL = f"""
WITH a AS (SELECT customer_id, min(days_since_last_purchase) AS recency_days, count(*) AS frequency, sum({_C}) AS s
           FROM customer_purchases GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, {_money('s', 18)} AS monetary,
       CASE WHEN recency_days IS NOT NULL THEN CAST(5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1)
            // (SELECT count(recency_days) FROM a) + 1 AS INTEGER) END AS recency_score,
       CAST(5 * (rank() OVER (ORDER BY frequency) - 1) // (SELECT count(*) FROM a) + 1 AS INTEGER) AS frequency_score,
       CAST(5 * (rank() OVER (ORDER BY s) - 1) // (SELECT count(*) FROM a) + 1 AS INTEGER) AS monetary_score
FROM a
"""

# Segment versions valid at a past instant.
CUSTOMER_MART_HISTORY_AS_OF_SQL = f"""
SELECT * FROM ({SEGMENT_HISTORY_SCD2_SQL})
WHERE valid_from <= TIMESTAMP '2025-11-15 02:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-11-15 02:00:00')
"""

# Purchases of groups with ten accounts or more that gender, age band, city and tier don't tell apart.
SHAREABLE_PURCHASES_SQL = """
WITH p AS (SELECT *, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band FROM customer_purchases),
g AS (SELECT gender, age_band, city, membership_type FROM p GROUP BY ALL HAVING count(DISTINCT customer_id) >= 10)
SELECT p.gender, p.age_band, p.city, p.membership_type, total_spend, items_purchased, average_rating, discount_applied,
       days_since_last_purchase, satisfaction_level
FROM p JOIN g ON p.gender IS NOT DISTINCT FROM g.gender AND p.age_band IS NOT DISTINCT FROM g.age_band
             AND p.city IS NOT DISTINCT FROM g.city AND p.membership_type IS NOT DISTINCT FROM g.membership_type
"""
