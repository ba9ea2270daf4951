"""Run the cleaning pipelines, publish their tables, report row counts and log failures."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import CleaningPipeline, CleaningRules
from tallyworks.operators.constraints import require_key
from tallyworks.plans.retail.rules import ALL_TABLE_RULES
from tallyworks.sources import files
from tallyworks.sources.error_log import logging_failures
from tallyworks.sources.named_table import CatalogTable
from tallyworks.sources.raw import validate_schema, read_table, table_path
from tallyworks.sources.table import Table

# Procedure names recorded in the error log for each table's cleaning pipeline.
PROCEDURE_NAMES = {
    "retail_customers": "sp_Clean_Customers",
    "retail_orders": "sp_Clean_Orders",
    "retail_order_items": "sp_Clean_OrdersItems",
    "retail_products": "sp_Clean_Products",
}


def log_cleaning_failures(
    error_log: Table | CatalogTable, rules: CleaningRules, run_time: datetime
) -> AbstractContextManager:
    return logging_failures(
        error_log,
        PROCEDURE_NAMES[rules.table],
        f"table {rules.table}, run time {run_time}",
    )


@dataclass(frozen=True)
class RetailCleaningRun:
    """Cleans retail tables and publishes them to `output_dir`, using a shared run time."""

    spark: SparkSession
    output_dir: str
    run_time: datetime

    @property
    def error_log(self) -> Table:
        return Table(self.spark, f"{self.output_dir}/error_log")

    @property
    def report(self) -> Table:
        return Table(self.spark, f"{self.output_dir}/cleaning_report")

    def table(self, rules: CleaningRules) -> Table:
        return Table(self.spark, f"{self.output_dir}/{rules.table}")

    def clean(
        self, rules: CleaningRules, read_source: Callable[[], DataFrame]
    ) -> Table:
        """Clean and publish one table. `read_source` is called here so that read failures are also logged."""
        with log_cleaning_failures(self.error_log, rules, self.run_time):
            cleaned_df = CleaningPipeline(
                validate_schema(read_source(), rules.table), rules, self.run_time
            ).cleaned
            table = self.table(rules)
            table.create_if_absent(cleaned_df.schema)
            return table.replace(cleaned_df)

    def clean_all(self, data_dir: str) -> Table:
        """Clean, validate and publish the four tables concurrently, then publish the report.

        If a table fails, the others still finish and the first error is raised. Retrying with the
        same run time resumes the run, skipping tables already published from the same input.
        """
        report_version = self.report.version()
        run_number = report_version.number + 1 if report_version else 1

        @inheritable_thread_target(self.spark)
        def clean_table(rules: CleaningRules) -> dict:
            with log_cleaning_failures(self.error_log, rules, self.run_time):
                return self._clean_and_count(rules, data_dir, run_number)

        with ThreadPoolExecutor(len(ALL_TABLE_RULES)) as pool:
            report_rows = list(pool.map(clean_table, ALL_TABLE_RULES))
        return self.report.replace(
            self.spark.createDataFrame(pa.Table.from_pylist(report_rows))
        )

    def _clean_and_count(
        self, rules: CleaningRules, data_dir: str, run_number: int
    ) -> dict:
        table = self.table(rules)
        source_fingerprint = files.fingerprint(
            self.spark, table_path(data_dir, rules.table)
        )
        run_metadata = {
            "number": run_number,
            "time": self.run_time.isoformat(),
            "source": source_fingerprint,
        }
        if table.notes().get("run") != run_metadata:
            raw_df = read_table(self.spark, data_dir, rules.table)
            change_metrics = Observation()
            cleaned_df = (
                CleaningPipeline(raw_df, rules, self.run_time)
                .cleaned_with_changes.observe(
                    change_metrics, F.count_if("changed").alias("rows")
                )
                .drop("changed")
            )

            def audit_output(written_df: DataFrame) -> dict:
                rows_out = require_key(written_df, rules.id_column)
                return {
                    "rows_out": rows_out,
                    "rows_changed": change_metrics.get["rows"] if rows_out else 0,
                }

            table.create_if_absent(cleaned_df.schema)
            table.replace(
                cleaned_df,
                {"run": run_metadata, "rows_in": raw_df.count()},
                audit_output,
            )

        counts = table.notes()
        return {
            "table_name": rules.table,
            "rows_in": counts["rows_in"],
            "rows_changed": counts["rows_changed"],
            "rows_deleted": counts["rows_in"] - counts["rows_out"],
            "rows_out": counts["rows_out"],
            "status": "succeeded",
        }
