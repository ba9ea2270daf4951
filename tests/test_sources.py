"""Tests for table, log, file, database and HTTP sources, using synthetic malformed files and simulated failures."""

import io
import urllib.error
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks import workspace
from tallyworks.operators.dedup import Deduplicator
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.error_log import logging_failures
from tallyworks.sources.raw import SchemaError, validate_schema
from tallyworks.sources.table import Table
from tests.support import make_raw_df, collect_sorted_rows

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
KEEP_LATEST_REVISION = Deduplicator(key=["id"], by=["revision"], highest=True)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def make_revision_df(spark, id_range, revision):
    return spark.range(id_range.start, id_range.stop, numPartitions=1).withColumn(
        "revision", F.lit(revision)
    )


def test_table_is_created_only_if_absent(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_absent(spark.range(1).schema)
    table.create_if_absent(spark.range(5))
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(2)).read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_failed_write_or_audit_preserves_previous_version(spark, table):
    def failing_audit(written_df):
        raise ValueError(f"{written_df.count()} rows are too many")

    table.replace(spark.range(2))
    with pytest.raises(JOB_EXCEPTIONS):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    with pytest.raises(ValueError, match="9 rows"):
        table.replace(spark.range(9), audit=failing_audit)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    table.append(
        spark.range(100, numPartitions=2).mapInArrow(
            fail_at_end_of_first_attempt, "id bigint"
        )
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(100))


def test_upserts_keep_latest_revision_regardless_of_order(spark, table):
    for id_range, revision in [
        (range(0, 3), 2),
        (range(2, 5), 1),
        (range(0, 1), 3),
        (range(2, 5), 1),
    ]:
        table.upsert(make_revision_df(spark, id_range, revision), KEEP_LATEST_REVISION)
    expected = [(0, 3), (1, 2), (2, 2), (3, 1), (4, 1)]
    assert collect_sorted_rows(table.read()) == expected

    (folder,) = table.compact().version().folders
    assert (
        collect_sorted_rows(spark.read.parquet(f"{table.path}/data/{folder}"))
        == expected
    )
    assert len(table.unused_folders()) == 4 and folder not in str(
        table.unused_folders()
    )


def test_upsert_partitions_rewrites_only_affected_partitions(spark, table):
    partition_expr = F.expr("id DIV 10000")
    table.replace(make_revision_df(spark, range(100_000), 0))
    assert table.upsert_partitions(
        make_revision_df(spark, range(1), 1), KEEP_LATEST_REVISION, partition_expr
    ) == [0]
    folders_before = set(table.version().folders)
    assert table.upsert_partitions(
        make_revision_df(spark, range(30_000, 30_002), 5),
        KEEP_LATEST_REVISION,
        partition_expr,
    ) == [3]
    assert (
        len(folders_before) == len(table.version().folders) == 10
        and len(folders_before - set(table.version().folders)) == 1
    )
    assert table.read().agg(F.count("*"), F.sum("revision")).first() == (100_000, 11)
    assert table.read([3, 77]).agg(F.count("*"), F.sum("revision")).first() == (
        10_000,
        10,
    )
    assert (
        table.read().columns == ["id", "revision"] and len(table.unused_folders()) == 2
    )


def test_append_rejects_stale_base_version(spark, table):
    stale_version = table.replace(spark.range(1)).version()
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.append(spark.range(2, 3), after=stale_version)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_concurrent_failures_get_consecutive_log_ids(table):
    def run_failing_job(job_index):
        with pytest.raises(ValueError), logging_failures(
            table, f"job {job_index}", "i" * 500
        ):
            raise ValueError("m" * 5000 * job_index)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(run_failing_job, range(3)))
    entries = table.read().orderBy("log_id").collect()
    assert [entry.log_id for entry in entries] == [1, 2, 3]
    assert [entry.error_time for entry in entries] == sorted(
        entry.error_time for entry in entries
    )
    assert {
        (e.procedure_name, len(e.error_message), len(e.batch_info)) for e in entries
    } == {
        ("job 0", len("ValueError"), 200),
        ("job 1", 4000, 200),
        ("job 2", 4000, 200),
    }


def test_original_error_propagates_when_log_retries_are_exhausted(table, monkeypatch):
    def failing_append(*args, **kwargs):
        raise FileExistsError

    monkeypatch.setattr(Table, "append", failing_append)
    with pytest.raises(ValueError, match="could not be logged"), logging_failures(
        table, "job", ""
    ):
        raise ValueError("broken")


def test_validate_schema_checks_required_columns_and_types(spark):
    items_df = make_raw_df(spark, "retail_order_items", [])
    validate_schema(
        items_df.withColumns(
            {"quantity": F.lit(1), "order_id": F.lit(1), "x": F.lit(1)}
        ),
        "retail_order_items",
    )
    with pytest.raises(
        SchemaError, match="order_id is string, not bigint; column sku is missing"
    ):
        validate_schema(
            items_df.drop("sku").withColumn("order_id", F.lit("1")),
            "retail_order_items",
        )


def test_temp_paths_use_shared_checkpoint_dir():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_temp_path(cluster_session, "edges").startswith(
        "hdfs:///shared/edges-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(make_fake_session("yarn", {}), "edges")


def test_local_session_without_checkpoint_dir_creates_and_reuses_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace.tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        workspace.get_shared_folder(session)
        == workspace.get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        "NULL",
        "\\N",
        "a,b",
        'a"b',
        '"',
        '""',
        "\\",
        '\\"',
        "#a",
        "\ufeffa",
        "é😀",
    ]
    values += ["a\nb", "a\r\nb", "\r", "\n", "\t", "a\0b", "x" * 100_000]
    rows = [(value, i, value) for i, value in enumerate(values)] + [(None, None, None)]
    schema = "a string, n int, b string"
    source_df = spark.createDataFrame(rows, schema)
    write_csv(source_df, str(tmp_path / "files"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "files"), schema)
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize(
    "content",
    ["n,a\n1,2\n", "a,n\nx,one\n", "a,n\nx\n", "a,n\nx,1,2\n", 'a,n\n"x"y",1\n'],
)
def test_read_csv_fails_on_invalid_header_or_record(spark, tmp_path, content):
    Path(tmp_path, "bad.csv").write_text(content)
    with pytest.raises(JOB_EXCEPTIONS):
        read_csv(spark, str(tmp_path / "bad.csv"), "a string, n int").collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_csv_detects_line_ending_from_header(spark, tmp_path, ending):
    csv_path = tmp_path / "a delivery.csv"
    csv_path.write_bytes(ending.join(["a,n", '"x\ny",1', "z,", ""]).encode())
    assert collect_sorted_rows(read_csv(spark, str(csv_path), "a string, n int")) == [
        ("x\ny", 1),
        ("z", None),
    ]


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    session = spark.newSession()
    csv_path = tmp_path / "large.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    csv_path.write_bytes(
        ("a,n\r\n" + "".join(f'"a, ""b""",{n}\r\n' for n in range(5000))).encode()
    )
    unsplit_df, split_df = (
        read_csv(session, str(csv_path), "a string, n int", splittable=splittable)
        for splittable in (False, True)
    )
    assert (
        collect_sorted_rows(unsplit_df)
        == collect_sorted_rows(split_df)
        == [('a, "b"', n) for n in range(5000)]
    )
    assert split_df.select(F.spark_partition_id()).distinct().count() > 3


def upsert(table, *rows):
    return table.upsert(
        table.spark.createDataFrame(rows, "sku string, shop int, price int")
    )
