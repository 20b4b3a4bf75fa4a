from lotlens.llm import queries, queries_sql
from lotlens.llm.line_dedup import remove_repeated_lines, find_duplicate_candidates
from lotlens.llm.tasks import select_id_and_bytes
from lotlens.sources.tables import read_table
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, query_duckdb, values

COOKIE_NOTICE = "This site uses cookies to work"
COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.repeated_lines(spark, medium_dir),
        query_duckdb(medium_dir, queries_sql.REPEATED_LINES),
    )


def test_keeps_duplicate_line_only_in_first_ranked_document(spark):
    docs_df = documents(
        spark,
        [
            (1, f"a\n \t{COOKIE_NOTICE.upper()}\r\nb"),
            (2, COOKIE_NOTICE),
            (3, f"{COOKIE_NOTICE}\n\n{COOKIE_NOTICE}"),
        ],
    )
    assert values(remove_repeated_lines(docs_df), *COLUMNS) == [
        (1, "a\nb", 3, 1),
        (2, "", 1, 1),
        (3, f"{COOKIE_NOTICE}\n\n{COOKIE_NOTICE}", 3, 0),
    ]
    assert values(
        remove_repeated_lines(docs_df, first="smallest"), "doc_id", "n_dropped"
    ) == [(1, 0), (2, 1), (3, 2)]


def test_line_keys_use_code_point_length_and_ascii_only_case_folding(spark):
    short_line, long_line = "é" * 19, "é" * 20
    texts = [
        f"{short_line}\n{long_line}",
        f"{short_line}\n{long_line}",
        f"{short_line}\n{long_line}",
        long_line.upper(),
        f"\xa0{long_line}",
    ]
    cleaned_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert values(cleaned_df, "doc_id", "text") == list(
        enumerate([short_line, short_line, *texts[2:]])
    )


def test_join_fallback_matches_broadcast_result(spark, small_dir):
    edge_cases_df = documents(
        spark,
        [
            (None, COOKIE_NOTICE),
            (1, None),
            (1, COOKIE_NOTICE),
            (1, COOKIE_NOTICE),
            (2, COOKIE_NOTICE),
            (3, COOKIE_NOTICE),
        ],
    )
    docs_df = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .union(edge_cases_df.select("doc_id", "text"))
    )
    assert_same_rows(
        remove_repeated_lines(docs_df, max_broadcast_keys=0),
        remove_repeated_lines(docs_df),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(
        f"line {line_number} of a very long document" for line_number in range(50_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, COOKIE_NOTICE),
        (3, COOKIE_NOTICE),
        (4, COOKIE_NOTICE),
        (None, COOKIE_NOTICE),
        (5, long_text),
    ]
    expected = [
        (None, COOKIE_NOTICE, 1, 0),
        (1, "", 1, 0),
        (2, "", 1, 0),
        *[(3, COOKIE_NOTICE, 1, 0)] * 2,
        (4, COOKIE_NOTICE, 1, 0),
    ]
    assert values(remove_repeated_lines(documents(spark, rows)), *COLUMNS) == [
        *expected,
        (5, long_text, 50_000, 0),
    ]
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_candidate_filter_has_few_false_positives_and_saturation_preserves_output(
    spark,
):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 12)}\n{COOKIE_NOTICE}")
            for doc_id in range(2000)
        ],
    )
    assert (
        2000
        <= find_duplicate_candidates(select_id_and_bytes(docs_df), 20, 1 << 20).count()
        < 2100
    )
    assert (
        find_duplicate_candidates(select_id_and_bytes(docs_df), 20, 8).count() == 4000
    )
    assert_same_rows(
        remove_repeated_lines(docs_df, max_filter_bytes=8),
        remove_repeated_lines(docs_df),
    )
