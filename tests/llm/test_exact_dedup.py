import pyarrow.parquet as pq
import pytest

from lotlens.llm import queries, queries_sql
from lotlens.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from lotlens.session import create_local_dataframe
from tests.llm.support import documents, get_executed_plan
from tests.support import assert_same_rows, query_duckdb, values

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, f"{tmp_path}/it's an index", buckets=4)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.exact_copies(spark, medium_dir),
        query_duckdb(medium_dir, queries_sql.EXACT_COPIES),
    )


def test_later_batch_deduplicates_against_stored_index_idempotently(spark, index):
    find_exact_duplicates(documents(spark, [(1, "a"), (2, "a"), (3, "b")]), index)
    spark.sql(f"DROP TABLE {index.table}")
    reopened_index = DigestIndex(spark, index.path, buckets=99)
    second_batch_df = documents(spark, [(7, "a"), (8, "A"), (9, "a "), (10, "A")])
    for _ in range(2):
        actual = values(
            find_exact_duplicates(second_batch_df, reopened_index), *COLUMNS
        )
        assert actual == [
            (7, 2, 1, False),
            (8, 10, 2, False),
            (9, 9, 1, True),
            (10, 10, 2, True),
        ]
        assert (reopened_index.buckets, values(reopened_index.read(), "keep_id")) == (
            4,
            [2, 3, 9, 10],
        )


def test_index_is_sorted_within_buckets_and_not_shuffled_in_join(
    spark, index, tmp_path
):
    find_exact_duplicates(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]), index
    )
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)
    plan = get_executed_plan(
        index.unknown(create_local_dataframe(spark, [(b"x",)], "digest binary"))
    )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_edge_case_rows(spark, index):
    assert find_exact_duplicates(documents(spark, []), index).isEmpty()
    long_text = "x" * 3_000_000
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a"),
            (3, "a"),
            (3, "b"),
            (None, "c"),
            (4, long_text),
            (5, long_text + "y"),
        ],
    )
    assert values(find_exact_duplicates(docs_df, index), *COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        *[(3, 3, 2, True)] * 2,
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df, index)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "extra") for doc_id in (2, 3, 3, 4, 5)
    ]
