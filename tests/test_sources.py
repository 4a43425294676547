"""Tests for reading CSV directories and writing tables. All file contents are synthetic."""

import gzip
import random
import re
import sys

import pytest
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from cabinvoice import schemas, settings
from cabinvoice.sources import folders, jdbc
from cabinvoice.sources.csv_records import (
    FEEDBACK_EXPORT_LAYOUT,
    parse_records,
    scan_records,
)
from cabinvoice.sources.csv_tables import read_csv
from cabinvoice.sources.deliveries import read_folder_splits, extract_archive
from cabinvoice.sources.jdbc import OPTION_PREFIX, JdbcTable, get_connection_options
from cabinvoice.sources.keyed_table import KeyedTable
from cabinvoice.sources.tables import CatalogTable, ParquetTable
from tests import brute_force
from tests.support import (
    Stopped,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    rows,
    inject_failure_at_call,
)

NOTES_SCHEMA = "id long, note string, amount double"
SAMPLE_NOTES = [
    (1, "", 0.1),
    (1, "", 0.1),
    (None, None, None),
    (9, " é😡\n" * 9000, float("nan")),
]


def test_schema_is_inferred_across_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        " File_ID ,share,ok,day,x.y\n1,2,TRUE,2025-03-01,NA\n"
    )
    (tmp_path / "two.csv").write_text(
        "share,file_id,ok\n0.5,N/A,false\n", encoding="utf-16"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["file_id", "share", "ok", "day", "x.y"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows_equal(
        df, [(1, 2.0, True, "2025-03-01", None), (None, 0.5, False, None, None)]
    )


def test_splitting_files_preserves_records(spark, tmp_path, configure):
    configure(settings.CSV_PIECE_BYTES.key, 23)
    rng, expected = random.Random(2), []
    # Deliberately malformed CSV: stray and unclosed quotes at random positions.
    tokens = [
        ",",
        "\n",
        "\n",
        "\r\n",
        '"',
        ',"',
        '",',
        '""',
        "text",
        "é",
        "\n" * 30,
        "x" * 60,
    ]
    for file_id in range(60):
        encoding = rng.choice(
            ["utf-8", "utf-8-sig", "utf-16le", "utf-16be", "windows-1252"]
        )
        multibyte_chars = ["ਢ", "∊"] if encoding.startswith("utf") else []
        header = rng.choice(["a,b,c\n", '"a\n\nb",b,c\r\n', "\n" * 50 + "a,b,c\n"])
        text = header + "".join(rng.choices(tokens + multibyte_chars, k=80))
        bom = "\ufeff" if encoding.startswith("utf-16") else ""
        (tmp_path / f"{file_id}__a b%20.csv").write_bytes((bom + text).encode(encoding))
        expected += [
            (file_id, fields)
            for fields in brute_force.normalize_records(*brute_force.parse_csv(text))
        ]
    splits_df = read_folder_splits(spark, str(tmp_path))
    assert splits_df.count() > 300
    assert_rows_equal(scan_records(splits_df).drop("header"), expected)


@pytest.fixture(params=["folder", "catalog", "database"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetTable(spark, str(tmp_path / "notes"))
    if request.param == "catalog":
        return CatalogTable(spark, tmp_path.name, str(tmp_path / "notes"))
    return JdbcTable(
        spark, "notes", get_connection_options(spark, or_embedded=True), "id"
    )


def test_append_keeps_duplicates_and_replace_is_idempotent(spark, table):
    notes_df = create_df(spark, NOTES_SCHEMA, SAMPLE_NOTES)
    table.create_if_absent(notes_df.schema)
    assert table.read().dtypes == notes_df.dtypes and table.read().isEmpty()
    table.append(notes_df)
    table.create_if_absent(notes_df.schema)
    table.append(notes_df)
    assert_rows_equal(table.read(), SAMPLE_NOTES * 2)
    assert table.read().filter(col("note") == "").count() == 4
    for _ in range(2):
        table.replace(spark.range(3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_jdbc_connection_options_are_read_from_config(spark, configure):
    with pytest.raises(RuntimeError, match="url"):
        get_connection_options(spark)
    # Dummy URL and user; no connection is opened.
    options = {"url": "jdbc:postgresql://db.example/feedback", "user": "loader"}
    for name, value in options.items():
        configure(OPTION_PREFIX + name, value)
    assert get_connection_options(spark, or_embedded=True) == options


def test_task_retry_does_not_duplicate_rows_in_jdbc_table(spark, monkeypatch):
    original_write, write_calls = JdbcTable._write, []

    def duplicate_first_write(self, staged_df, name, mode):
        original_write(
            self, staged_df if write_calls else staged_df.union(staged_df), name, mode
        )
        write_calls.append(name)

    monkeypatch.setattr(JdbcTable, "_write", duplicate_first_write)
    table = JdbcTable(spark, "notes", get_connection_options(spark, or_embedded=True))
    table.append(create_df(spark, NOTES_SCHEMA, SAMPLE_NOTES))
    assert_rows_equal(table.read(), SAMPLE_NOTES)


def test_append_once_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path / "numbers [1]"))
    inject_failure_at_call(monkeypatch, folders, "move_data_files", call=1)
    with pytest.raises(Stopped):
        table.append_once(spark.range(50), "first")
    for _ in range(2):
        table.append_once(spark.range(50), "first")
    table.rewrite(lambda df: df)
    table.append_once(spark.range(50), "first")
    assert_rows_equal(table.read(), spark.range(50))


def test_replace_preserves_previous_data_on_failure_and_success(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(5))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(1).select(raise_error("bad row").cast("long").alias("id"))
        )
    assert_rows_equal(table.read(), spark.range(5))
    table.replace(spark.range(2))
    assert_rows_equal(spark.read.parquet(f"{table.path}.previous/*"), spark.range(5))


@pytest.mark.parametrize("step", [1, 2, 3])
def test_interrupted_rewrite_completes_on_retry(spark, tmp_path, monkeypatch, step):
    table = ParquetTable(spark, str(tmp_path / "numbers"))
    table.append(spark.range(5).union(spark.range(5)))
    inject_failure_at_call(monkeypatch, folders, "rename", call=step)
    with pytest.raises(Stopped):
        table.rewrite(lambda df: df.distinct())
    table.rewrite(lambda df: df.distinct())
    assert_rows_equal(table.read(), spark.range(5))


def test_keyed_table_matches_reference_dict_across_snapshots_and_replays(
    spark, tmp_path
):
    schema = StructType.fromDDL("key string, value int")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    assert table.version() is None and rows(table.read()) == []
    expected = {"a": 0, None: 0}
    table.initialize(create_df(spark, schema, expected.items()))
    rng = random.Random(4)
    for version in range(1, 6):
        previous_rows = list(expected.items())
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample([*"abc", None], 2)
        ]
        for _ in range(2):
            table.upsert(
                create_df(spark, "key string, value int, _deleted boolean", changes),
                version,
            )
        for key, value, is_deleted in changes:
            expected.pop(key, None) if is_deleted else expected.update({key: value})
        assert_rows_equal(table.read(), list(expected.items()))
        assert_rows_equal(table.read(before=version), previous_rows)
    (tmp_path / "0000000006-changes").mkdir()
    assert table.version() == 5


def test_small_batch_reads_and_compacts_only_affected_partitions(
    spark, tmp_path, configure
):
    configure(settings.ROWS_PER_PART.key, 100)
    schema = StructType.fromDDL("key long, value long")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=1)
    table.initialize(spark.range(5000).selectExpr("id AS key", "0L AS value"))
    batch_df = spark.range(10).selectExpr("id AS key", "1L AS value")
    assert len(table.read().inputFiles()) == 51
    assert len(table.read(matching=batch_df.select("key")).inputFiles()) <= 10
    table.upsert(table.plus(batch_df, 1), 1)
    assert 0 < len(list(tmp_path.glob("*1-snapshot*/*/*.parquet"))) <= 10
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 4990), (1, 10)])


def test_keyed_table_splits_growing_partitions_and_drops_empty_ones(
    spark, tmp_path, configure
):
    configure(settings.ROWS_PER_PART.key, 5)
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], snapshot_every=1
    )
    table.upsert(spark.range(3), 1)
    table.upsert(spark.range(3, 40), 2)
    assert len(table.read().inputFiles()) > 4
    table.upsert(spark.range(1, 40).withColumn("_deleted", lit(True)), 3)
    assert rows(table.read()) == [(0,)]


def test_keyed_table_ignores_versions_before_latest_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], snapshot_every=1
    )
    table.upsert(spark.range(3), 7)
    # Simulate an old directory with an unparseable name and an interrupted write.
    for dir_name in ("0000000006-not-a-version", "0000000008-changes"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "0000000006-not-a-version" / "_SUCCESS").touch()
    assert table.version() == 7 and table.has_version(7) and not table.has_version(8)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_read_csv_reports_all_rejected_files_and_records(spark, tmp_path, configure):
    configure(settings.CSV_PIECE_BYTES.key, 500)
    large_csv = "\n".join(map(str, ["n", *range(5000)])).encode()
    contents = [b"n\n1\n2,wide\n", b"", b"\n\n", b"n,N\n3,4\n"]
    contents += map(gzip.compress, [b"n\n5", large_csv])
    (tmp_path / "in").mkdir()
    for file_id, content in enumerate(contents):
        (tmp_path / "in" / f"{file_id}__a +%.csv").write_bytes(content)
    problems_table = ParquetTable(spark, str(tmp_path / "problems"))
    df = read_csv(
        spark, str(tmp_path / "in"), encoding="UTF-8", problems=problems_table
    )
    assert rows(df) == [(1,)]
    expected = [
        "wide_record",
        "empty",
        "empty",
        "header_collision",
        "compressed",
        "compressed",
    ]
    assert_rows_equal(
        problems_table.read().select("file_id", "problem"), list(enumerate(expected))
    )


def test_parsing_does_not_shuffle_or_cache_records(spark, tmp_path):
    for file_id in range(40):
        (tmp_path / f"{file_id}.csv").write_text("text\nhello\n")
    parsed = parse_records(
        read_folder_splits(spark, str(tmp_path)), FEEDBACK_EXPORT_LAYOUT
    )
    assert "Exchange" not in get_physical_plan(parsed.records)
    plan = get_physical_plan(parsed.staged().problems())
    assert (
        re.search("PartitionFilters: .*rejected", plan)
        and "InMemoryRelation" not in plan
    )


def test_loads_small_and_large_files_from_hadoop_only_filesystem(
    spark, tmp_path, configure
):
    configure(settings.CSV_PIECE_BYTES.key, 100)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.sample.link./deliveries", tmp_path.as_uri())
    files = [
        (1, "small.csv", None, b"n\n1\n"),
        (2, "large.csv", None, b"n\n" + b"2\n" * 500),
    ]
    archive_df = create_df(spark, schemas.DELIVERIES_SCHEMA, files)
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "viewfs://sample/")
    try:
        extracted_dir = extract_archive(archive_df, "/deliveries/today")
        assert scan_records(read_folder_splits(spark, extracted_dir)).count() == 501
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    assert (tmp_path / "today" / "2__large.csv").exists()


def test_extract_archive_fails_fast_when_executors_cannot_write_to_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "resolved", lambda *_: "unheard://of/place")
    with pytest.raises(ValueError, match="Cannot unpack into unheard"):
        extract_archive(create_df(spark, schemas.DELIVERIES_SCHEMA, []), str(tmp_path))


def test_rejects_doubles_reserved_as_derby_sentinels(spark):
    sentinel_df = create_df(spark, NOTES_SCHEMA, [(1, "", sys.float_info.max)])
    with pytest.raises(Exception, match="most extreme doubles"):
        rows(jdbc._reject_sentinel_values(sentinel_df))
