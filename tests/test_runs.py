import random
from datetime import datetime

import pytest

from lotlens.operators import joins
from lotlens.session import create_local_dataframe
from tests.support import values


def at(hour, minute=0):
    return datetime(2024, 3, 10, hour, minute)


@pytest.mark.parametrize("words", [1, 16, 1 << 20])
def test_anti_join_is_exact_for_any_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    keys = [
        (lot, wafer) for lot in (None, "", "A", "A ") for wafer in (None, *range(60))
    ]
    input_df = create_local_dataframe(
        spark, [(*key, 1) for key in keys * 2], "lot string, wafer int, `vdd.min` int"
    )
    excluded_keys_df = create_local_dataframe(
        spark, keys[::3] * 2, "lot string, wafer bigint"
    )
    result_df = joins.drop_matching(input_df, excluded_keys_df, ["lot", "wafer"])
    assert result_df.dtypes == input_df.dtypes
    assert values(result_df, "lot", "wafer") == [
        key for key in keys if key not in keys[::3] for _ in range(2)
    ]
