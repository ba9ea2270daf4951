"""Working directories on shared storage that is accessible to all executors and survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new temporary path for a trial run."""
    return output_dir or new_temp_path(spark, "output")


def materialize(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write `rows` to the shared folder with the given Parquet `options` and read them back.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it also gives the
    optimizer accurate size statistics and enables column pruning downstream.
    """
    spark = rows.sparkSession
    temp_path = new_temp_path(spark, prefix)
    rows.write.options(**options).parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(temp_path)
