"""Helpers for building small document DataFrames. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotlens.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest keep_id kept group_size fingerprint node component_id score predicted lang_pred found label code size ids "
    "start length offset partition part block count rank place curve is_query lost n_lines _row _salt a.b"
).split()

SYLLABLES = {
    "aa": "ka ri to mu ne sho ta ki".split(),
    "bb": "ber lich ung sch ein tz keit ö".split(),
    "cc": "ça ou eau ré ment ille é que".split(),
}


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word.capitalize() + "." if i % 9 == 0 else word for i, word in enumerate(words)
    )


def junk(seed: int, language: str = "aa") -> str:
    """Generate low-quality text with excess symbols, a repeated word or all caps, depending on `seed`."""
    words = generate_text(seed, language=language).split()
    variants = (
        [f"{word}###" for word in words],
        words[:1] * 50,
        [f"{word.upper()}!!" for word in words],
    )
    return " ".join(variants[seed % 3])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
