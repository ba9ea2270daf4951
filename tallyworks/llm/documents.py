"""Helpers for reading corpus tables and joining results back to their source documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.sizes import repartition_small_input
from tallyworks.sources.raw import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str) -> str:
    """Return the path to `filename` in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {filename}, or give the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, repartitioning small inputs to use the available cores."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )


def document_key() -> Column:
    """Build a compact document join key that tolerates null and duplicate ids.

    Keys sort by `doc_id`, nulls first. Rows with the same id and text share a key and so get the same result.
    """
    fields = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
    return F.struct(*fields).alias("document")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Return the `document` key and the input columns, nested in a `row` struct to avoid name collisions in joins."""
    return docs.select(document_key(), F.struct("*").alias("row"))
