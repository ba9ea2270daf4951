"""In-place cleaning of retail tables registered in the Spark catalog."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import SparkSession

from tallyworks.operators.cleaning import CleaningPipeline
from tallyworks.plans.retail.publish import log_cleaning_failures
from tallyworks.plans.retail.rules import ALL_TABLE_RULES
from tallyworks.run_times import default_run_time
from tallyworks.sources.named_table import CatalogTable
from tallyworks.sources.raw import validate_schema


def clean_in_place(
    spark: SparkSession,
    table_names: Mapping[str, str],
    error_log: str = "error_log",
    run_time: datetime | None = None,
) -> None:
    """Clean existing tables sequentially. `table_names` maps logical names, such as `retail_orders`, to catalog names.

    As with an UPDATE, each table keeps its schema: timestamps keep their time zone semantics, and numbers in
    string columns are written back as strings. If the run is interrupted, each table holds either its original
    or its cleaned rows. Failures are appended to the `error_log` table, created if needed, and re-raised.
    """
    run_time = run_time or default_run_time()
    rules_by_table = {rules.table: rules for rules in ALL_TABLE_RULES}
    for rules, name in [
        (rules_by_table[logical_name], name)
        for logical_name, name in table_names.items()
    ]:
        with log_cleaning_failures(CatalogTable(spark, error_log), rules, run_time):
            table = CatalogTable(spark, name)
            table.replace(
                CleaningPipeline(
                    validate_schema(table.read(), rules.table), rules, run_time
                ).cleaned
            )
