"""CSV readers and writers that round-trip nulls, empty strings, whitespace, quotes, newlines and microseconds."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotlens.functions.keys import quoted
from lotlens.functions.parsing import fields_sql
from lotlens.operators.ordering import add_row_numbers
from lotlens.session import materialize
from lotlens.sources.files import list_empty_files, read_files
from lotlens.sources.text import text_pieces

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable, so each file is read by a single task.
_MAX_FIELDS_PER_FILE = 4_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, with nulls as empty fields and empty strings as `""`. File names follow row order."""
    df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_FIELDS_PER_FILE // len(df.columns)
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing on malformed rows or a header that does not match `schema`."""
    # The parser maps unquoted empty fields to `nullValue`; a unique sentinel keeps them distinct from `""`.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(folder)


def read_numeric_csv(
    spark: SparkSession, path: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """Read an integer `key` and numeric `columns` by name from a CSV file or folder; other columns are ignored.

    Raises `ValueError` if a requested column is missing. All files in a folder must have the same header.
    """
    first_line = spark.read.text(path).selectExpr(fields_sql("value")).first()
    header = first_line[0] if first_line else []
    missing_columns = [name for name in (key, *columns) if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    column_types = {key: "bigint", **dict.fromkeys(columns, "double")}
    schema = ", ".join(
        f"{quoted(name or f'_{i}')} {column_types.get(name, 'string')}"
        for i, name in enumerate(header)
    )
    reader = spark.read.schema(schema).options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*map(quoted, column_types))


def read_positional_csv(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read numeric CSV files with a header by column position, returning `line_no` and a `values` array.

    Data lines are numbered from 1 across all files in file name order. Empty fields and NaN are read as 0.
    Raises `ValueError` if a header or line does not have `num_columns` fields, or if a value is not numeric.
    """
    values_sql = f"transform({fields_sql('line')}, field -> nanvl(try_cast(if(field = '', '0', field) AS double), 0D))"
    lines_df = materialize(
        text_pieces(read_files(spark, path).unionByName(list_empty_files(spark, path)))
        .selectExpr(
            "file_id", "piece", f"size({fields_sql('header')}) AS named", "lines"
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (at, line)")
        .selectExpr("file_id", "piece", "at", "named", f"{values_sql} AS values")
    )
    is_malformed = f"named != {num_columns:d} OR array_size(values) != {num_columns:d} OR exists(values, value -> value IS NULL)"
    if malformed_row := lines_df.where(is_malformed).select("file_id").first():
        raise ValueError(
            f"{malformed_row.file_id} does not have {num_columns} columns of numbers"
        )
    return add_row_numbers(
        lines_df.where("at IS NOT NULL"), ["file_id", "piece", "at"], "line_no"
    ).select("line_no", "values")
