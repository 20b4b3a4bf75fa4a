from lotlens.llm.__main__ import main
from lotlens.llm.queries import CHAT_TOKENIZER
from lotlens.llm.queries_sql import EXACT_COPIES
from tests.llm.support import documents
from tests.support import assert_same_rows, query_duckdb, read_table_rows, values


def test_query_and_chat_commands_write_output(spark, small_dir, tmp_path):
    main(["exact-copies", "--data", small_dir, "--out", f"{tmp_path}/copies"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copies"), query_duckdb(small_dir, EXACT_COPIES)
    )
    turns_path = f"{small_dir}/conversations.parquet"
    main(
        [
            "format-chats",
            "--turns",
            turns_path,
            "--tokenizer",
            CHAT_TOKENIZER,
            "--out",
            f"{tmp_path}/chats",
        ]
    )
    expected_conv_ids = sorted(
        set(values(read_table_rows(small_dir, "conversations"), "conv_id"))
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/chats"), "conv_id") == expected_conv_ids
    )


def test_new_texts_deduplicates_against_earlier_crawls(spark, tmp_path):
    for name, rows in {"first": [(1, "a")], "second": [(2, "a"), (3, "b")]}.items():
        documents(spark, rows).write.parquet(crawl_path := f"{tmp_path}/{name}")
        main(
            [
                "new-texts",
                "--docs",
                crawl_path,
                "--index",
                f"{tmp_path}/index",
                "--out",
                f"{crawl_path}-new",
            ]
        )
    assert values(spark.read.parquet(f"{tmp_path}/second-new"), "doc_id") == [3]
