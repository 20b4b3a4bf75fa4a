"""Test the physical plan properties that queries need in order to scale to large data."""

import re

import pytest

from lotlens import queries
from lotlens.session import create_local_dataframe
from lotlens.sources.files import as_whole_files
from lotlens.stdf import results
from tests.support import values

# Maximum number of shuffles that each query's rows may pass through. The rows must stay in the JVM.
SHUFFLE_COUNTS = {
    "yield_rollup": 3,
    "wafer_root_cause": 4,
    "failing_site_share": 3,
    "fail_bin_pareto": 2,
    "retest_recovery": 2,
    "wafer_map": 2,
    "grid_density": 2,
    "stacked_lot_map": 2,
    "soft_vote": 1,
    "new_records_anti_join": 0,
    "batch_zscore": 0,
    "export_die_scan": 0,
}


def get_explain_output(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("relate", [results.die_table, results.parametric_results])
def test_records_of_unsplit_logs_are_joined_without_shuffle(spark, capsys, relate):
    plan = get_explain_output(
        relate(
            as_whole_files(
                create_local_dataframe(
                    spark, [(1, b"")], "file_id bigint, content binary"
                )
            )
        ),
        capsys,
    )
    assert plan.count("MapInArrow") == 1 and not re.search("Exchange|Sort|Window", plan)
