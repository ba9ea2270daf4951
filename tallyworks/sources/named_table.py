"""Tables registered by name in the Spark session catalog."""

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PATH_SUFFIX_PATTERN = r"(-[0-9a-f]{32})?/*$"


@dataclass(frozen=True)
class CatalogTable:
    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create_if_absent(self, schema: StructType) -> None:
        self._execute(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
        )

    def append(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, preserving column types. `df` may be derived from the table.

        An overwrite would delete the old files first, so the data is written to a new sibling directory and
        the table location is switched in one catalog call. The table's owner must clean up the old directory.
        Raises `ValueError` unless this is an unpartitioned, unbucketed Parquet or ORC table.
        """
        (metadata_json,) = self._execute(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        file_format = metadata.get("provider", "").lower()
        if file_format not in ("parquet", "orc") or metadata.keys() & {
            "partition_columns",
            "bucket_columns",
        }:
            raise ValueError(
                f"{self.name} is not a Parquet or ORC table without partitions and buckets"
            )
        new_location = re.sub(
            _PATH_SUFFIX_PATTERN, f"-{uuid.uuid4().hex}", metadata["location"], count=1
        )
        schema = self.read().schema
        df.select(
            *(df[field.name].cast(field.dataType) for field in schema)
        ).write.save(new_location, file_format)
        self._execute(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", folder=new_location
        )

    def _execute(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name, **params})
