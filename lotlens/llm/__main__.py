"""Command-line interface for the text operators: `python -m lotlens.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction

from lotlens.llm import chat, exact_dedup, queries, warc
from lotlens.session import build_session

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lotlens.llm", description="Prepare text for language models, on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; under spark-submit its own applies"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(name: str, summary: str, **options: str) -> None:
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        for option, help_text in (
            options | {"out": "new folder for the results"}
        ).items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)

    for name, query in QUERIES.items():
        add_job(
            name,
            query.__doc__,
            data="folder of input tables, each named <table>.parquet",
        )
    add_job(
        "new-texts",
        "Keep the documents whose text an index lacks.",
        docs="Parquet table",
        index="its folder",
    )
    add_job(
        "format-chats",
        "Render and tokenise conversations.",
        turns="Parquet table",
        tokenizer="its JSON file",
    )
    add_job(
        "convert-arc", "Convert ARC archives to WARC.", archives="folder of ARC files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.job == "convert-arc":
        warc.convert_arc_files(spark, args.archives, args.out).groupBy().sum().show()
    elif args.job == "new-texts":
        index = exact_dedup.DigestIndex(spark, args.index)
        exact_dedup.drop_exact_duplicates(
            spark.read.parquet(args.docs), index
        ).write.parquet(args.out)
    elif args.job == "format-chats":
        chat.format_conversations(
            spark.read.parquet(args.turns), args.tokenizer
        ).write.parquet(args.out)
    else:
        QUERIES[args.job.replace("-", "_")](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
