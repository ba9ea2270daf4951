"""Entry point for the constraint checks on the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.constraints import count_violations
from tallyworks.sources.raw import read_table

KEYS = {
    "retail_customers": "customer_id",
    "retail_orders": "order_id",
    "retail_order_items": "order_item_id",
    "retail_products": "product_id",
    "covid_patients": "patient_id",
    "series_payloads": "fetch_id",
}

# Declared maximum lengths of the string columns, in characters.
MAX_LENGTHS = {
    "retail_orders": {
        "status": 100,
        "currency": 10,
        "shipping_address": 400,
        "shipping_city": 200,
        "shipping_state": 100,
        "shipping_zip": 50,
    },
    "retail_order_items": {"sku": 100},
}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and max-length violations, and flag the tables that pass all checks."""
    reports = [
        count_violations(
            read_table(spark, data_dir, table), key, MAX_LENGTHS.get(table, {})
        ).select(F.lit(table).alias("table_name"), "*")
        for table, key in KEYS.items()
    ]
    return reduce(DataFrame.union, reports)
