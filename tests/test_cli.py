"""Tests for CLI commands not already covered by the job-specific tests."""

from datetime import datetime

import pytest

from lotlens.cli import JOBS, main
from lotlens.plans.stages import YieldStore
from lotlens.queries.yields_sql import FAIL_BIN_PARETO
from lotlens.schemas import INPUT_TABLES
from lotlens.sources.database import URL_SETTING, Database, execute, read_jdbc_table
from tests.support import (
    DEFAULT_LIMIT,
    assert_same_rows,
    make_export_text,
    make_df,
    make_dies,
    values,
)


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_description(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_exported_stdf_logs_decode_into_tables(spark, tmp_path):
    make_dies(spark, {"n": 2}, {"sbin": 7}).write.parquet(f"{tmp_path}/dies")
    main(["stdf-export", "--dies", f"{tmp_path}/dies", "--out", f"{tmp_path}/logs"])
    main(["stdf-tables", "--logs", f"{tmp_path}/logs", "--out", f"{tmp_path}/tables"])
    assert values(spark.read.parquet(f"{tmp_path}/tables/PRR"), "SOFT_BIN") == [0, 0, 7]


def test_load_edit_and_publish_store(spark, tmp_path):
    store = YieldStore(spark, f"{tmp_path}/store")
    store_args = ["--store", f"{tmp_path}/store"]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/lot.txt").write_text(make_export_text({"n": 9}, {"sbin": 5}))
    edit = DEFAULT_LIMIT | {
        "edit_id": 1,
        "edited_at": datetime(2024, 4, 1),
        "sbin": 5,
        "custom_ub": 0.3,
    }
    make_df(spark, INPUT_TABLES["limit_edits"], [edit]).write.parquet(
        f"{tmp_path}/edits"
    )
    main(["disposition", *store_args, "--exports", f"{tmp_path}/exports"])
    main(["edit-limits", *store_args, "--edits", f"{tmp_path}/edits"])
    main(["lot-stats", *store_args])
    assert values(
        store.limits().where("custom_ub IS NOT NULL"), "scope", "sbin", "custom_ub"
    ) == [("wafer", 5, 0.3)]

    with pytest.raises(SystemExit, match=URL_SETTING):
        main(["publish", *store_args])
    database = Database.from_settings(spark)
    try:
        main(["--conf", f"{URL_SETTING}={database.url}", "publish", *store_args])
        assert_same_rows(
            read_jdbc_table(spark, database, "lot_analysis"), store.report()
        )
        execute(spark, database, ["DELETE FROM lot_data"])
        (tmp_path / "exports/more.txt").write_text(
            make_export_text({"lot": "a much longer lot"})
        )
        main(["disposition", *store_args, "--exports", f"{tmp_path}/exports"])
        main(["publish", *store_args])
    finally:
        spark.conf.unset(URL_SETTING)
    assert_same_rows(read_jdbc_table(spark, database, "lot_analysis"), store.report())
    assert_same_rows(
        read_jdbc_table(spark, database, "lot_data"), store.lot_data.read(task_id=2)
    )
    assert_same_rows(
        read_jdbc_table(spark, database, "lot_stats", "sbin"), store.limits()
    )
