"""Declared schemas of the three mart outputs, used when reading them back from files."""

from __future__ import annotations

from pyspark.sql import types as T

MART_SCHEMAS = {
    "revenue_per_day": T.StructType([
        T.StructField("purchase_date", T.DateType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("transactions", T.LongType()),
        T.StructField("avg_order_value", T.DecimalType(10, 2)),
    ]),
    "top_products": T.StructType([
        T.StructField("product_category", T.StringType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("units", T.LongType()),
        T.StructField("orders", T.LongType()),
    ]),
    "customer_segmentation": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("lifetime_spend", T.DecimalType(14, 2)),
        T.StructField("avg_rating", T.DecimalType(4, 2)),
        T.StructField("total_items", T.LongType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]),
}
