"""Reference SQL (DuckDB dialect) for the jobs over raw export lines.

TYPED_LINES_SQL restates the parsing rules: null tokens, trimmed finite numbers,
whole-valued integers, the discount flag, and nulls for headers a file lacks.
"""

_NULL_TOKENS = "'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>'"
_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_INTEGER = "'^[+-]?[0-9]+$'"


def _cell(c):
    return f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({_NULL_TOKENS}) THEN NULL ELSE {c} END)"


def _double(c):
    t = f"trim({_cell(c)})"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({t}, {_NUMBER}) AND isfinite({d}) THEN {d} END)"


def _integral(c, sql_type, lo, hi, hi_strict):
    t = f"trim({_cell(c)})"
    d = _double(c)
    upper = f"{d} < {hi}" if hi_strict else f"{d} <= {hi}"
    return (f"(CASE WHEN regexp_matches({t}, {_INTEGER}) THEN TRY_CAST({t} AS {sql_type}) "
            f"WHEN {d} >= {lo} AND {upper} AND {d} = floor({d}) THEN CAST({d} AS {sql_type}) END)")


def _present(header):
    return f"coalesce(list_contains(header, '{header}'), true)"


def _field(name, header, expr):
    return f"CASE WHEN {_present(header)} THEN {expr} END AS {name}"


# Every raw line with its eleven parsed fields.
TYPED_LINES_SQL = f"""
SELECT r.file_id, r.line_no,
  {_field('customer_id', 'Customer ID', _integral('customer_id', 'BIGINT', '-9223372036854775808.0', '9223372036854775808.0', True))},
  {_field('gender', 'Gender', _cell('gender'))},
  {_field('age', 'Age', _integral('age', 'INTEGER', '-2147483648.0', '2147483647.0', False))},
  {_field('city', 'City', _cell('city'))},
  {_field('membership_type', 'Membership Type', _cell('membership_type'))},
  {_field('total_spend', 'Total Spend', _double('total_spend'))},
  {_field('items_purchased', 'Items Purchased', _integral('items_purchased', 'INTEGER', '-2147483648.0', '2147483647.0', False))},
  {_field('average_rating', 'Average Rating', _double('average_rating'))},
  CASE WHEN {_present('Discount Applied')}
       THEN coalesce(lower(discount_applied) IN ('true', '1', 'yes'), false) ELSE false END AS discount_applied,
  {_field('days_since_last_purchase', 'Days Since Last Purchase', _integral('days_since_last_purchase', 'INTEGER', '-2147483648.0', '2147483647.0', False))},
  {_field('satisfaction_level', 'Satisfaction Level', _cell('satisfaction_level'))}
FROM purchase_raw r LEFT JOIN landed_files f ON r.file_id = f.file_id
"""

_FIELDS = ("customer_id, gender, age, city, membership_type, total_spend, items_purchased, "
           "average_rating, discount_applied, days_since_last_purchase, satisfaction_level")

# Parsed lines that carry a customer, a spend and a tier.
DROP_INCOMPLETE_LINES_SQL = f"""
SELECT * FROM ({TYPED_LINES_SQL})
WHERE customer_id IS NOT NULL AND total_spend IS NOT NULL AND membership_type IS NOT NULL
"""

# Columns with nulls after parsing, and how many.
NULL_PROFILE_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
c AS (SELECT {', '.join(f'CAST(count(*) - count({f}) AS BIGINT) AS {f}' for f in _FIELDS.split(', '))} FROM t)
SELECT column_name, nulls FROM (UNPIVOT c ON {_FIELDS} INTO NAME column_name VALUE nulls)
WHERE nulls > 0
"""

# Lines, distinct parsed rows and duplicates.
DUPLICATE_ROW_COUNT_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
g AS (SELECT count(*) AS copies FROM t GROUP BY {_FIELDS})
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS lines, count(*) AS distinct_rows,
       CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) AS duplicate_rows
FROM g
"""

_RANGES = [("age", 18, 100), ("total_spend", 0, 100000), ("items_purchased", 1, 10000),
           ("average_rating", 1.0, 5.0), ("days_since_last_purchase", 0, 3650)]

# Values outside the allowed ranges, per ranged column.
OUT_OF_RANGE_COUNTS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL})
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS BIGINT) AS out_of_range FROM t" for c, lo, hi in _RANGES)}
"""

_ALLOWED = {
    "gender": "'Male', 'Female'",
    "city": "'New York', 'Los Angeles', 'Chicago', 'San Francisco', 'Miami', 'Houston'",
    "membership_type": "'Gold', 'Silver', 'Bronze'",
    "satisfaction_level": "'Satisfied', 'Neutral', 'Unsatisfied'",
}

# Label values outside the allowed sets, with the lines carrying each.
UNEXPECTED_VALUES_SQL = f"""
WITH t AS ({TYPED_LINES_SQL})
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS lines FROM t WHERE {c} IS NOT NULL AND {c} NOT IN ({v}) GROUP BY {c}" for c, v in _ALLOWED.items())}
"""

_EXPECTED = ("['Customer ID', 'Gender', 'Age', 'City', 'Membership Type', 'Total Spend', "
             "'Items Purchased', 'Average Rating', 'Discount Applied', 'Days Since Last Purchase', "
             "'Satisfaction Level']")

# Per landed file: line count, missing headers, critical nulls and the gate verdict.
FILE_GATE_RESULTS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
s AS (SELECT file_id, count(*) AS lines,
             count(*) - count(customer_id) AS nc, count(*) - count(total_spend) AS ns,
             count(*) - count(membership_type) AS nm
      FROM t GROUP BY file_id),
j AS (SELECT f.file_id, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
             list_filter({_EXPECTED}, lambda x: NOT list_contains(f.header, x)) AS missing_columns,
             CAST(coalesce(nc, 0) AS BIGINT) AS null_customer_id,
             CAST(coalesce(ns, 0) AS BIGINT) AS null_total_spend,
             CAST(coalesce(nm, 0) AS BIGINT) AS null_membership_type
      FROM landed_files f LEFT JOIN s ON f.file_id = s.file_id),
r AS (SELECT *, CASE WHEN lines = 0 THEN 'empty'
                     WHEN list_has_any(missing_columns, ['Customer ID', 'Total Spend', 'Membership Type'])
                       THEN 'missing_critical_column'
                     WHEN null_customer_id > 0 OR null_total_spend > 0 OR null_membership_type > 0
                       THEN 'critical_null' END AS reason
      FROM j)
SELECT *, reason IS NULL AS passed FROM r
"""

# Files grouped by header layout.
HEADER_LAYOUTS_SQL = f"""
WITH g AS (SELECT header, count(*) AS files, min(received_at) AS first_received,
                  max(received_at) AS last_received
           FROM landed_files GROUP BY header)
SELECT header, files, first_received, last_received,
       list_filter({_EXPECTED}, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x, i: list_contains({_EXPECTED}, x) AND list_position(header, x) = i)
         != list_filter({_EXPECTED}, lambda x: list_contains(header, x)) AS reordered
FROM g
"""

_RANGE_PRED = " + ".join(f"CAST(coalesce({c} < {lo} OR {c} > {hi}, false) AS BIGINT)" for c, lo, hi in _RANGES)
_LABEL_PRED = " + ".join(f"CAST(coalesce({c} NOT IN ({v}), false) AS BIGINT)" for c, v in _ALLOWED.items())
_NULL_PRED = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _FIELDS.split(", "))

# Per landed file: the quality scorecard.
FILE_QUALITY_SUMMARY_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
s AS (SELECT file_id, count(*) AS lines, sum({_NULL_PRED}) AS null_cells,
             sum({_RANGE_PRED}) AS out_of_range, sum({_LABEL_PRED}) AS unexpected_labels
      FROM t GROUP BY file_id),
d AS (SELECT file_id, count(*) AS distinct_rows FROM (SELECT DISTINCT file_id, {_FIELDS} FROM t) GROUP BY file_id),
g AS ({FILE_GATE_RESULTS_SQL})
SELECT g.file_id, g.lines,
       CAST(coalesce(s.null_cells, 0) AS BIGINT) AS null_cells,
       CAST(coalesce(s.out_of_range, 0) AS BIGINT) AS out_of_range,
       CAST(coalesce(s.unexpected_labels, 0) AS BIGINT) AS unexpected_labels,
       CAST(g.lines - coalesce(d.distinct_rows, 0) AS BIGINT) AS duplicate_lines,
       g.passed, g.reason
FROM g LEFT JOIN s ON g.file_id = s.file_id LEFT JOIN d ON g.file_id = d.file_id
"""

# The whole landed input validated as one data set.
STRICT_VALIDATION_GATE_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
a AS (SELECT count(*) AS lines, count(*) - count(customer_id) AS nc,
             count(*) - count(total_spend) AS ns, count(*) - count(membership_type) AS nm FROM t),
h AS (SELECT coalesce(flatten(list(list_filter(['Customer ID', 'Total Spend', 'Membership Type'],
                                               lambda x: NOT list_contains(header, x)))), []) AS absent
      FROM landed_files),
m AS (SELECT list_filter(['Customer ID', 'Total Spend', 'Membership Type'],
                         lambda x: list_contains(absent, x)) AS missing_critical FROM h),
b AS (SELECT CAST(a.lines AS BIGINT) AS lines, coalesce(m.missing_critical, []) AS missing_critical,
             map_from_entries(list_filter([{{'k': 'customer_id', 'v': CAST(nc AS BIGINT)}},
                                           {{'k': 'total_spend', 'v': CAST(ns AS BIGINT)}},
                                           {{'k': 'membership_type', 'v': CAST(nm AS BIGINT)}}],
                                          lambda e: e.v > 0)) AS critical_nulls
      FROM a, m),
r AS (SELECT *, CASE WHEN lines = 0 THEN 'empty'
                     WHEN len(missing_critical) > 0 THEN 'missing_critical_column'
                     WHEN cardinality(critical_nulls) > 0 THEN 'critical_null' END AS reason FROM b)
SELECT *, reason IS NULL AS passed FROM r
"""

# Lenient cleaning of all lines.
CLEAN_PURCHASES_LENIENT_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
d AS (SELECT DISTINCT {_FIELDS} FROM t)
SELECT customer_id, gender, age, city, membership_type, total_spend, items_purchased,
       average_rating, discount_applied, days_since_last_purchase,
       coalesce(satisfaction_level, 'Unknown') AS satisfaction_level, 'kaggle' AS data_source
FROM d WHERE customer_id IS NOT NULL AND total_spend IS NOT NULL AND membership_type IS NOT NULL
"""

# Counts removed by lenient cleaning.
CLEANING_STATS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
g AS (SELECT {_FIELDS}, count(*) AS copies FROM t GROUP BY ALL),
a AS (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_before, count(*) AS distinct_rows,
             count(*) FILTER (WHERE customer_id IS NULL OR total_spend IS NULL OR membership_type IS NULL)
               AS incomplete
      FROM g)
SELECT rows_before, CAST(distinct_rows - incomplete AS BIGINT) AS rows_after,
       CAST(rows_before - distinct_rows AS BIGINT) AS duplicates_removed,
       CAST(incomplete AS BIGINT) AS rows_removed_missing_critical
FROM a
"""

# Strict ingestion: lines of files passing every gate, deduplicated across files.
INGEST_PURCHASES_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
g AS ({FILE_GATE_RESULTS_SQL}),
d AS (SELECT DISTINCT {_FIELDS} FROM t WHERE file_id IN (SELECT file_id FROM g WHERE passed))
SELECT customer_id, gender, age, city, membership_type, total_spend, items_purchased,
       average_rating, discount_applied, days_since_last_purchase,
       coalesce(satisfaction_level, 'Unknown') AS satisfaction_level, 'kaggle' AS data_source
FROM d
"""

# Ingested purchase rows with the line that came first and the number of copies.
PURCHASE_ROW_LINEAGE_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
k AS (SELECT t.*, f.received_at FROM t JOIN landed_files f USING (file_id)
      WHERE file_id IN (SELECT file_id FROM ({FILE_GATE_RESULTS_SQL}) WHERE passed)),
g AS (SELECT {_FIELDS}, min({{'r': received_at, 'f': file_id, 'l': line_no}}) AS o, count(*) AS copies,
             count(DISTINCT file_id) AS files FROM k GROUP BY {_FIELDS})
SELECT o.f AS file_id, o.l AS line_no, * EXCLUDE (o) REPLACE (coalesce(satisfaction_level, 'Unknown') AS satisfaction_level)
FROM g
"""

# Critical fields that parse to null although the header lists them.
REJECTED_LINE_DETAILS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
j AS (SELECT f.file_id, f.file_name, f.header, r.line_no, r.customer_id AS c, r.total_spend AS s, r.membership_type AS m,
             t.customer_id, t.total_spend, t.membership_type
      FROM t JOIN purchase_raw r USING (file_id, line_no) JOIN landed_files f USING (file_id))
SELECT file_id, file_name, line_no, 'customer_id' AS column_name, c AS raw_text FROM j
WHERE customer_id IS NULL AND {_present('Customer ID')}
UNION ALL SELECT file_id, file_name, line_no, 'total_spend', s FROM j WHERE total_spend IS NULL AND {_present('Total Spend')}
UNION ALL SELECT file_id, file_name, line_no, 'membership_type', m FROM j
WHERE membership_type IS NULL AND {_present('Membership Type')}
"""

# Files that fail a gate, with the first reason.
QUARANTINED_FILES_SQL = f"""
SELECT f.file_id, f.file_name, f.received_at, f.extract_date, g.reason
FROM landed_files f JOIN ({FILE_GATE_RESULTS_SQL}) g USING (file_id) WHERE NOT g.passed
"""

# Distance of each file's numbers from those of all other files, over every value that occurs.
_CELLS = " UNION ALL ".join(f"SELECT file_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM t WHERE {c} IS NOT NULL" for c, _, _ in _RANGES)
EXPORT_FILE_DRIFT_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}), u AS ({_CELLS}),
f AS (SELECT file_id, column_name, count(*) AS n FROM u GROUP BY ALL),
a AS (SELECT column_name, count(*) AS total FROM u GROUP BY ALL),
v AS (SELECT column_name, v, count(*) AS n FROM u GROUP BY ALL),
c AS (SELECT column_name, v, sum(n) OVER (PARTITION BY column_name ORDER BY v) AS upto FROM v),
o AS (SELECT file_id, column_name, v, count(*) AS n FROM u GROUP BY ALL),
g AS (SELECT f.file_id, column_name, f.n AS file_values, total - f.n AS other_values, upto,
             sum(coalesce(o.n, 0)) OVER (PARTITION BY f.file_id, column_name ORDER BY c.v) AS own
      FROM f JOIN a USING (column_name) JOIN c USING (column_name) LEFT JOIN o ON o.file_id = f.file_id AND o.column_name = c.column_name AND o.v = c.v)
SELECT file_id, column_name, file_values, other_values, CAST(max(abs(own / file_values - (upto - own) / other_values)) AS DOUBLE) AS distance
FROM g WHERE other_values > 0 GROUP BY ALL
"""

# Revenue of each purchase date by the day on which its rows arrived first.
REVENUE_AS_KNOWN_SQL = f"""
WITH r AS (SELECT CAST(extract_date - days_since_last_purchase AS DATE) AS purchase_date,
                  CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS known_on, CAST(round(total_spend * 100) AS BIGINT) AS c
           FROM ({PURCHASE_ROW_LINEAGE_SQL}) JOIN landed_files USING (file_id)),
d AS (SELECT purchase_date, known_on, sum(c) AS s, count(*) AS n FROM r GROUP BY ALL)
SELECT purchase_date, known_on, CAST(CAST(s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS added_revenue, n AS added_orders,
       CAST(CAST(sum(s) OVER w AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS revenue, CAST(sum(n) OVER w AS BIGINT) AS orders
FROM d WINDOW w AS (PARTITION BY purchase_date ORDER BY known_on)
"""
