"""Tests for the four pipeline stages: state across deliveries, restarts, the CLI, and model output columns."""

import csv
from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError

from lotlens.cli import main
from lotlens.functions.patterns import PATTERNS
from lotlens.plans.stages import YieldStore, load_die_table
from lotlens.queries.maps_sql import WAFER_MAP
from lotlens.session import setting_unless_given
from lotlens.sources.database import URL_SETTING, Database, execute, read_jdbc_table
from tests.support import (
    backdate,
    make_export_text,
    finished_stages,
    make_dies,
    make_limits,
    values,
)

FIRST_LOT = ({"lot": "A", "n": 9}, {"lot": "A", "sbin": 5})
SECOND_LOT = ({"lot": "B", "n": 8}, {"lot": "B", "sbin": 5, "n": 2})

# The first lot is checked against the default bounds. Its yields (0.9 and 0.1) plus the margin
# become the bounds for the second lot.
EXPECTED_COMBINED_REPORT = [
    (1, "A", 0, -0.89),
    (1, "A", 5, -0.09),
    (2, "B", 0, 0.109),
    (2, "B", 5, -0.099),
]


def get_report_rows(store):
    return values(store.report(), "task_id", "lot", "sbin", "offset")


def write_input_files(directory, **contents):
    directory.mkdir(parents=True)
    for name, text in contents.items():
        (directory / f"{name}.txt").write_text(text)
    return str(directory)


def test_next_delivery_processes_one_delivery_per_run(spark, tmp_path):
    dies = make_dies(
        spark,
        *FIRST_LOT,
        {"lot": "A", "batch_no": 2},
        *(die | {"batch_no": 3} for die in SECOND_LOT),
    )
    dies.write.parquet(f"{tmp_path}/dies")
    for expected in (EXPECTED_COMBINED_REPORT[:2], EXPECTED_COMBINED_REPORT):
        main(
            [
                "next-delivery",
                "--dies",
                f"{tmp_path}/dies",
                "--store",
                f"{tmp_path}/store",
            ]
        )
        assert get_report_rows(YieldStore(spark, f"{tmp_path}/store")) == expected


def test_each_stage_runs_as_separate_command(spark, tmp_path):
    store = YieldStore(spark, f"{tmp_path}/store")
    store_args = ["--store", f"{tmp_path}/store"]
    make_limits(spark, {"sbin": 0, "min_ub": 0.5, "custom_ub": 1.0}).write.parquet(
        f"{tmp_path}/limits"
    )
    export_text = make_export_text(
        *(
            die | {"T01;mV": "0.5", "Unused;V": "", "testprgrev": ""}
            for die in FIRST_LOT
        )
    )
    exports_dir = write_input_files(
        tmp_path / "exports", good=export_text, broken="lot\nA\n", empty=""
    )

    main(["seed", *store_args, "--limits", f"{tmp_path}/limits"])
    for _ in range(2):
        main(
            [
                "lot-info",
                *store_args,
                "--exports",
                exports_dir,
                "--handoff",
                f"{tmp_path}/handoff",
            ]
        )
    part_files = (tmp_path / "handoff").glob("task-*/*.csv")
    handoff_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [row["t01"] for row in handoff_rows] == ["0.5"] * 10
    assert not {"unused", "testprgrev"} & handoff_rows[0].keys()
    quarantined = values(store.quarantine.read(), "status", "content")
    assert quarantined == [("missing_column", b""), ("missing_column", b"lot\nA\n")]

    main(["lot-data", *store_args])
    assert values(store.limits(), "custom_ub") == [1.0]
    main(["lot-stats", *store_args, "--family", "POWER", "--sigma", "2.5"])
    assert set(values(store.limits(), "family", "custom_ub")) == {("POWER", None)}
    main(["lot-analysis", *store_args])
    assert get_report_rows(store) == [(1, "A", 0, 0.1), (1, "A", 5, -0.09)]


def test_watch_exports_resumes_after_restart(spark, tmp_path):
    command = [
        "watch-exports",
        "--landing",
        f"{tmp_path}/landing",
        "--store",
        f"{tmp_path}/store",
    ]
    write_input_files(tmp_path / "landing/1", first=make_export_text(*FIRST_LOT))
    main(command)
    write_input_files(tmp_path / "landing/2", broken="lot,LOT\n", empty="")
    write_input_files(
        tmp_path / "landing/10",
        resent=make_export_text(*FIRST_LOT),
        second=make_export_text(*SECOND_LOT),
    )
    backdate(tmp_path / "landing/10")
    main(command)
    main(command)
    store = YieldStore(spark, f"{tmp_path}/store")
    assert get_report_rows(store) == EXPECTED_COMBINED_REPORT
    assert values(store.quarantine.read(), "status") == [
        "missing_column",
        "name_collision",
    ]


def test_deliveries_with_subdirectories_create_separate_tasks(spark, tmp_path):
    write_input_files(
        tmp_path / "7/landing zone/3/tester1", c=make_export_text(*FIRST_LOT)
    )
    write_input_files(tmp_path / "7/landing zone/4/1", c=make_export_text(*SECOND_LOT))
    main(
        [
            "watch-exports",
            "--landing",
            f"{tmp_path}/7/landing zone/",
            "--store",
            f"{tmp_path}/store",
        ]
    )
    store = YieldStore(spark, f"{tmp_path}/store")
    assert (store.tasks(), get_report_rows(store)) == (
        {1: "3@0", 2: "4@0"},
        EXPECTED_COMBINED_REPORT,
    )


@pytest.mark.parametrize("deliveries", [1, 10])
def test_die_table_is_scanned_twice_regardless_of_delivery_count(
    spark, tmp_path, deliveries
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lots = (
        {"batch_no": batch_no, "lot": f"L{lot}"}
        for batch_no in range(deliveries)
        for lot in (0, batch_no)
    )
    dies = make_dies(spark, *lots)
    store = YieldStore(spark, str(tmp_path))
    load_die_table(store, dies.mapInArrow(count_rows, dies.schema))
    assert rows_read.value == 2 * dies.count()
    assert values(store.ledger(), "task_id", "lot") == [
        (batch_no + 1, f"L{batch_no}") for batch_no in range(deliveries)
    ]
    assert set(values(store.new_dies(deliveries).read(), "lot")) == {
        f"L{deliveries - 1}"
    }


def test_database_delivery_is_exactly_once_with_long_strings_and_failed_insert(
    spark, tmp_path, monkeypatch
):
    def fail_on_insert(session, database, statements):
        execute(
            session,
            database,
            [*statements, "STOP"] if "INSERT" in "".join(statements) else statements,
        )

    long_lot_dies = [
        die | {"batch_no": 2, "lot": "B" * 40, "endtimestamp": None}
        for die in SECOND_LOT
    ]
    make_dies(spark, *FIRST_LOT, *long_lot_dies).write.parquet(f"{tmp_path}/dies")
    command = ["database-delivery", "--dies", f"{tmp_path}/dies"]
    database = Database.from_settings(spark)
    with setting_unless_given(spark, URL_SETTING, database.url):
        main(command)
        with monkeypatch.context() as patch, pytest.raises(Py4JJavaError, match="STOP"):
            patch.setattr("lotlens.sources.database.execute", fail_on_insert)
            main(command)
        main(command)
        main(command)
    actual = values(
        read_jdbc_table(spark, database, "lot_analysis"),
        "task_id",
        "lot",
        "sbin",
        "offset",
    )
    assert actual == [
        (task_id, lot.replace("B", "B" * 40), *rest)
        for task_id, lot, *rest in EXPECTED_COMBINED_REPORT
    ]
    assert values(read_jdbc_table(spark, database, "lot_info"), "task_id") == [1, 2]


def assert_model_columns(report):
    rows_by_wafer = defaultdict(list)
    for row in report:
        rows_by_wafer[row["lot"], row["wafer"], row["insertion"]].append(row)
    for rows in rows_by_wafer.values():
        recovered = sum(row["retest"] for row in rows if row["sbin"])
        is_failing = any(row["pf"] == "fail" for row in rows)
        for row in rows:
            if row["sbin"]:
                assert 0 <= row["retest"] <= row["qty"]
                assert row["wafer_signature"] in (*PATTERNS, None)
            else:
                assert (row["retest"], row["wafer_signature"]) == (
                    row["qty"] + recovered if is_failing else None,
                    "",
                )
    assert any(
        row["sbin"] and row["retest"] and row["wafer_signature"] for row in report
    )


def test_wide_die_table_is_partitioned_by_delivery_without_sorting(spark, tmp_path):
    dies = make_dies(
        spark, *({"batch_no": i % 2, "lot": f"L{i % 2}"} for i in range(100))
    )
    store = YieldStore(spark, str(tmp_path))
    with finished_stages(spark) as stages:
        load_die_table(store, dies)
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() == 100
    ] == [0]
    assert [values(store.new_dies(task_id).read(), "lot") for task_id in (1, 2)] == [
        ["L0"] * 50,
        ["L1"] * 50,
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
