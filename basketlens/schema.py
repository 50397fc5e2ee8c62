"""Purchase data model: column names, CSV header mapping, types and quality rules.

The schema is declared once here and every reader, validator and writer uses it.
CSV exports name their columns with human headers (``Customer ID``); inside the
library every column has a snake_case name (``customer_id``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# CSV header names of a purchase export, in declared file order.
EXPECTED_HEADERS = [
    "Customer ID",
    "Gender",
    "Age",
    "City",
    "Membership Type",
    "Total Spend",
    "Items Purchased",
    "Average Rating",
    "Discount Applied",
    "Days Since Last Purchase",
    "Satisfaction Level",
]

# snake_case column for each header, same order.
FIELDS = [
    "customer_id",
    "gender",
    "age",
    "city",
    "membership_type",
    "total_spend",
    "items_purchased",
    "average_rating",
    "discount_applied",
    "days_since_last_purchase",
    "satisfaction_level",
]

HEADER_TO_FIELD = dict(zip(EXPECTED_HEADERS, FIELDS))
FIELD_TO_HEADER = dict(zip(FIELDS, EXPECTED_HEADERS))

# A file (or data set) cannot be ingested without these columns.
CRITICAL_HEADERS = ["Customer ID", "Total Spend", "Membership Type"]
CRITICAL_FIELDS = [HEADER_TO_FIELD[h] for h in CRITICAL_HEADERS]

# Inclusive allowed ranges of the ranged numeric columns.
VALUE_RANGES = {
    "age": (18, 100),
    "total_spend": (0, 100_000),
    "items_purchased": (1, 10_000),
    "average_rating": (1.0, 5.0),
    "days_since_last_purchase": (0, 3650),
}

# Allowed label values; comparison is exact (case, spaces, Unicode form).
ALLOWED_VALUES = {
    "gender": ["Male", "Female"],
    "city": ["New York", "Los Angeles", "Chicago", "San Francisco", "Miami", "Houston"],
    "membership_type": ["Gold", "Silver", "Bronze"],
    "satisfaction_level": ["Satisfied", "Neutral", "Unsatisfied"],
}

# Cell texts that mean "no value" in a raw export (besides null and empty text).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-nan", "#N/A", "<NA>"]

# Texts that make the discount flag true, compared lower-cased and untrimmed.
TRUE_TOKENS = ["true", "1", "yes"]

# Fill value for a missing satisfaction level.
UNKNOWN_SATISFACTION = "Unknown"

# data_source tags of the two row origins.
SOURCE_EXPORT = "kaggle"
SOURCE_GENERATED = "generated"

LONG_FIELDS = ["customer_id"]
INT_FIELDS = ["age", "items_purchased", "days_since_last_purchase"]
DOUBLE_FIELDS = ["total_spend", "average_rating"]
NUMERIC_FIELDS = ["customer_id", "age", "total_spend", "items_purchased", "average_rating",
                  "days_since_last_purchase"]
LABEL_FIELDS = ["gender", "city", "membership_type", "satisfaction_level"]

PURCHASE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("membership_type", T.StringType()),
    T.StructField("total_spend", T.DoubleType()),
    T.StructField("items_purchased", T.IntegerType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("discount_applied", T.BooleanType()),
    T.StructField("days_since_last_purchase", T.IntegerType()),
    T.StructField("satisfaction_level", T.StringType()),
    T.StructField("data_source", T.StringType()),
])
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]

# All-text schema of raw export lines as they land (one row per CSV line).
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in FIELDS]
)

# Product category thresholds on items purchased, highest first.
PRODUCT_CATEGORIES = [(18, "Premium Bundle"), (12, "Smart Bundle"), (8, "Essentials")]
DEFAULT_CATEGORY = "Basics"

# Value segment thresholds on lifetime spend, highest first.
VALUE_SEGMENTS = [(2000, "High Value"), (900, "Mid Value")]
DEFAULT_SEGMENT = "Low Value"

MART_NAMES = ["revenue_per_day", "top_products", "customer_segmentation"]

# Stored (database) schema of the three marts: (column, SQL type, Spark type); key first.
MART_STORED_SCHEMA = {
    "revenue_per_day": [
        ("purchase_date", "DATE", T.DateType()),
        ("revenue", "DECIMAL(14,2)", T.DecimalType(14, 2)),
        ("transactions", "INTEGER", T.IntegerType()),
        ("avg_order_value", "DECIMAL(10,2)", T.DecimalType(10, 2)),
    ],
    "top_products": [
        ("product_category", "VARCHAR(64)", T.StringType()),
        ("revenue", "DECIMAL(18,2)", T.DecimalType(18, 2)),
        ("units", "BIGINT", T.LongType()),
        ("orders", "INTEGER", T.IntegerType()),
    ],
    "customer_segmentation": [
        ("customer_id", "BIGINT", T.LongType()),
        ("lifetime_spend", "DECIMAL(14,2)", T.DecimalType(14, 2)),
        ("avg_rating", "DECIMAL(4,2)", T.DecimalType(4, 2)),
        ("total_items", "BIGINT", T.LongType()),
        ("membership_type", "VARCHAR(32)", T.StringType()),
        ("city", "VARCHAR(64)", T.StringType()),
        ("segment", "VARCHAR(32)", T.StringType()),
    ],
}

# Sort key of each mart's written output.
MART_SORT = {
    "revenue_per_day": [("purchase_date", True)],
    "top_products": [("revenue", False), ("product_category", True)],
    "customer_segmentation": [("lifetime_spend", False), ("customer_id", True)],
}
