"""Tests for stored tables, CSV I/O, file output and JDBC publishing."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PythonException

from lotlens.schemas import DIES_SCHEMA
from lotlens.session import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    scratch_scope,
    setting_unless_given,
    get_checkpoint_dir,
)
from lotlens.sources import filesystem
from lotlens.sources.csv_files import read_positional_csv, read_csv, write_csv
from lotlens.sources.database import (
    Database,
    publish,
    read_jdbc_table,
    get_column_widths,
    compute_text_widths,
)
from lotlens.sources.files import write_files
from lotlens.sources.store import KeyedTable, StagedPart, StoredTable
from lotlens.sources.tables import run_sql
from tests.support import assert_same_rows, make_dies, make_ledger, values


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).create(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        StoredTable(spark, str(tmp_path)).replace(failing_df)
    assert values(StoredTable(spark, str(tmp_path)).read(), "id") == [0, 1, 2]


def test_tagged_append_is_idempotent_and_readable_by_tag(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for task_id in (1, 2, 1):
        table.append(spark.range(task_id, task_id + 1), task_id=task_id)
    assert values(table.read(), "id") == [1, 2]
    assert values(table.read(task_id=2), "id") == [2]
    assert len(table.unused_folders()) == 1
    with pytest.raises(ValueError, match="Cannot append"):
        table.append(spark.range(1).toDF("other"))


def test_long_commit_log_stays_compact_and_consistent_across_readers(spark, tmp_path):
    writer, reader = (StoredTable(spark, str(tmp_path)) for _ in range(2))
    schema, expected = spark.range(1).schema, []
    for part_id in range(1, 128):
        tags = {"task_id": part_id - 7 if part_id % 10 == 0 else part_id}
        writer.commit(StagedPart(writer, f"parts/{part_id}", tags, schema))
        expected = [
            *(existing_tags for existing_tags in expected if existing_tags != tags),
            tags,
        ]
        if part_id % 9 == 1:
            assert reader.tags() == StoredTable(spark, str(tmp_path)).tags() == expected
    part_entry_count = sum(
        len(json.loads(file.read_text())["parts"])
        for file in tmp_path.glob("commits/*.json")
    )
    assert part_entry_count < 4 * 127


def test_commit_without_base_is_read_as_full_snapshot(spark, tmp_path):
    schema = spark.range(1).schema
    for version in (1, 2, 3):
        parts = [
            {"folder": f"parts/{part_id}", "tags": {"task_id": part_id}}
            for part_id in range(version)
        ]
        manifest = {"version": version, "schema": schema.jsonValue(), "parts": parts}
        filesystem.write_json(
            spark, f"{tmp_path}/commits/{version:012d}.json", manifest
        )
    table = StoredTable(spark, str(tmp_path))
    for part_id in (3, 4):
        table.commit(
            StagedPart(table, f"parts/{part_id}", {"task_id": part_id}, schema)
        )
    assert StoredTable(spark, str(tmp_path)).tags() == [
        {"task_id": part_id} for part_id in range(5)
    ]


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "key int, value int", max_parts=2)
    for rows in ([(1, 1), (None, 1)], [(1, 2), (2, 2)], [(None, 3)], [(2, 4)]):
        table.upsert(create_local_dataframe(spark, rows, table.schema))
    assert values(table.read(), "key", "value") == [(None, 3), (1, 2), (2, 4)]
    assert len(table.table.tags()) == 2


def test_csv_round_trip_preserves_edge_case_strings_and_microseconds(spark, tmp_path):
    # Synthetic remarks that a naive CSV writer would corrupt.
    remarks = [
        None,
        "",
        " ",
        "nan",
        'say "hi", ok',
        "a\\",
        "a\nb",
        "a\r\nb",
        "\r",
        '""',
        "#1",
        "µ日本",
        "x" * 70_000,
    ]
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    dies_df = make_dies(
        spark,
        *(
            {"remark": text, "t28": text, "begintimestamp": dst_gap_timestamp}
            for text in remarks
        ),
    )
    write_csv(dies_df, f"{tmp_path}/dies")
    assert_same_rows(read_csv(spark, f"{tmp_path}/dies", DIES_SCHEMA), dies_df)


def test_positional_csv_numbers_rows_across_files_and_rejects_malformed_files(
    spark, tmp_path
):
    for name, text in {
        "b.csv": "x,y\r\n3,\r\n3,\r\n",
        "a.csv": 'p,q\n1,"2"\n',
        "c.csv": "x,y\n",
    }.items():
        (tmp_path / name).write_text(text)
    expected = [(1, [1, 2]), (2, [3, 0]), (3, [3, 0])]
    assert (
        values(read_positional_csv(spark, str(tmp_path), 2), "line_no", "values")
        == expected
    )
    assert (
        values(read_positional_csv(spark, f"{tmp_path}/a.csv", 2), "line_no", "values")
        == expected[:1]
    )
    for malformed_csv in ("", "x,y\n1\n", "x,y\n1,two\n"):
        (tmp_path / "d.csv").write_text(malformed_csv)
        with pytest.raises(ValueError, match="d.csv does not have 2 columns"):
            read_positional_csv(spark, str(tmp_path), 2)


def test_write_files_is_idempotent_and_never_overwrites(spark, tmp_path):
    def write(content):
        return write_files(
            create_local_dataframe(
                spark, [("a.txt", content)], "file_name string, content string"
            ),
            str(tmp_path),
        )

    assert_same_rows(write("first"), write("first"))
    with pytest.raises(PythonException, match="other content"):
        write("second")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["first"]


def test_publish_supports_append_fail_and_replace_modes(spark):
    database = Database.from_settings(spark)
    edge_case_run = {
        "lot": "日本 ",
        "test_program": None,
        "begin_timestamp": datetime(2024, 3, 10, 2, 30, 0, 7),
    }
    ledger_df = make_ledger(
        spark, edge_case_run, edge_case_run, {"lot": "", "end_timestamp": None}
    )
    assert compute_text_widths(ledger_df)["lot"] == 7
    for _ in range(2):
        publish(ledger_df, database, "runs")
    with pytest.raises(AnalysisException, match="already exists"):
        publish(ledger_df, database, "runs", "fail")
    assert_same_rows(
        read_jdbc_table(spark, database, "runs"), ledger_df.union(ledger_df)
    )
    for df in (ledger_df, ledger_df.limit(0)):
        publish(df, database, "runs", "replace")
        assert_same_rows(read_jdbc_table(spark, database, "runs"), df)


def test_publish_widens_text_columns_for_longer_values(spark):
    database = Database.from_settings(spark)
    short_df = make_ledger(spark, {})
    longer_df, longest_df = (
        make_ledger(spark, {"lot": "L" * length}) for length in (30, 60)
    )
    publish(short_df, database, "runs")
    for df, mode, expected_df in (
        (longer_df, "append", short_df.union(longer_df)),
        (longest_df, "refill", longest_df),
        (longer_df.drop("package"), "replace", longer_df.drop("package")),
    ):
        publish(df, database, "runs", mode)
        assert_same_rows(read_jdbc_table(spark, database, "runs"), expected_df)
        assert (
            get_column_widths(spark, database, "runs")["lot"]
            == compute_text_widths(expected_df)["lot"]
        )


@pytest.fixture
def unknown_jdbc_classes(spark):
    """Deregister JDBC drivers to simulate those supplied via `--jars`, which DriverManager does not discover."""
    driver_manager = spark._jvm.java.sql.DriverManager

    def deregister_drivers():
        drivers = list(
            spark._jvm.java.util.Collections.list(driver_manager.getDrivers())
        )
        for driver in drivers:
            driver_manager.deregisterDriver(driver)
        return drivers

    original_drivers = deregister_drivers()
    yield
    deregister_drivers()
    for driver in original_drivers:
        driver_manager.registerDriver(driver)


def test_database_connects_with_configured_jdbc_driver(spark, unknown_jdbc_classes):
    with setting_unless_given(
        spark, "spark.lotlens.jdbc.driver", "org.apache.derby.jdbc.EmbeddedDriver"
    ):
        database = Database.from_settings(spark)
    ledger_df = make_ledger(spark, {}, {"lot": None})
    publish(ledger_df, database, "runs")
    assert_same_rows(read_jdbc_table(spark, database, "runs"), ledger_df)


def test_scratch_scope_deletes_only_data_materialized_by_its_threads(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert scoped_df.count() == 3
    assert unscoped_df.count() == 2 and not any(
        filesystem.exists(spark, file) for file in scoped_df.inputFiles()
    )


def test_query_parameters_prevent_sql_injection(spark):
    lot = "x' OR '1'='1"
    tables = {"dies": make_dies(spark, {}, {"lot": lot})}
    result_df = run_sql(
        spark, "SELECT lot FROM dies WHERE lot = :lot", tables, {"lot": lot}
    )
    assert values(result_df, "lot") == [lot]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_write_csv_splits_large_partition_for_parallel_reads(spark, tmp_path):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id", *(f"{i} AS c{i}" for i in range(89))
    )
    write_csv(df, f"{tmp_path}/rows")
    lines_by_file = [
        path.read_text().splitlines()[1:]
        for path in sorted(tmp_path.glob("rows/*.csv"))
    ]
    assert max(map(len, lines_by_file)) < 50_000
    assert [
        int(line.partition(",")[0]) for lines in lines_by_file for line in lines
    ] == list(range(100_000))
    assert read_csv(spark, f"{tmp_path}/rows", df.schema).count() == 100_000
