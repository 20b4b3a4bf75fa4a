"""Publish pipeline stage tables to a SQL database over JDBC and read them back."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from lotlens.functions.keys import quoted
from lotlens.session import map_concurrently, materialize, scratch_scope

SETTING_PREFIX = "spark.lotlens.jdbc."
URL_SETTING = f"{SETTING_PREFIX}url"

IfExists = Literal["append", "refill", "replace", "fail"]

_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` holds the optional `user`, `password` and `driver`."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    chunk_rows: int = 1000
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Read `spark.lotlens.jdbc.url`, `.user`, `.password`, `.driver`, `.chunkRows` and `.connections`.

        In local mode the URL is optional and defaults to a new, empty in-memory Derby database
        for experimentation.
        """

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, default)

        url = get_setting("url")
        if not url:
            if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
                raise RuntimeError(
                    f"Set {URL_SETTING} to a database that all executors can reach."
                )
            url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        properties = {
            name: value
            for name in ("user", "password", "driver")
            if (value := get_setting(name))
        }
        return cls(
            url,
            properties,
            int(get_setting("chunkRows", "1000")),
            int(get_setting("connections", "8")),
        )

    def options(self) -> dict[str, str]:
        return {"url": self.url, "preferTimestampNTZ": "true", **self.properties}


@contextmanager
def _open_connection(spark: SparkSession, database: Database) -> Iterator:
    if driver_class := database.properties.get("driver"):
        # Register the driver explicitly: DriverManager cannot see classes added with `--jars`.
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            driver_class
        )
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield connection
    finally:
        connection.close()


def execute(spark: SparkSession, database: Database, statements: Sequence[str]) -> None:
    """Execute SQL statements on the database in a single transaction."""
    with _open_connection(spark, database) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
        except Exception:
            connection.rollback()
            raise
        connection.commit()


def compute_text_widths(df: DataFrame) -> dict[str, int]:
    """Return the maximum byte length of each string column, with a minimum of 1."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    width_exprs = [
        greatest(F.max(octet_length(quoted(name))), lit(1)) for name in string_columns
    ]
    return (
        dict(zip(string_columns, df.agg(*width_exprs).first()))
        if string_columns
        else {}
    )


def get_column_widths(
    spark: SparkSession, database: Database, table: str
) -> dict[str, int] | None:
    """Return the declared width of each column, or None if the table does not exist."""
    schema, _, name = _validate_table_name(table).rpartition(".")
    with _open_connection(spark, database) as connection:
        catalog = connection.getMetaData()
        case_variants = {
            (schema, name),
            (schema.upper(), name.upper()),
            (schema.lower(), name.lower()),
        }
        result_sets = (
            catalog.getTables(
                None, schema_name or connection.getSchema(), table_name, None
            )
            for schema_name, table_name in case_variants
        )
        if not any(result_set.next() for result_set in result_sets):
            return None
        metadata = (
            connection.createStatement()
            .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
            .getMetaData()
        )
        return {
            metadata.getColumnName(i): metadata.getPrecision(i)
            for i in range(1, metadata.getColumnCount() + 1)
        }


def publish(
    df: DataFrame, database: Database, table: str, if_exists: IfExists = "append"
) -> None:
    """Write `df` to `table`. String columns in a new table are sized to their longest value.

    If the table exists, `append` adds rows and `refill` overwrites them; both widen string columns as needed.
    `replace` drops and recreates the table with the schema of `df`, and `fail` raises an error.
    """
    publish_atomically(database, {table: (df, if_exists)})


def publish_atomically(
    database: Database, loads: Mapping[str, tuple[DataFrame, IfExists]]
) -> None:
    """Publish multiple tables atomically. `loads` maps each table name to its DataFrame and `publish` mode.

    Executors write to staging tables in batches, then a single transaction copies the rows to the targets. Readers
    never see a partial load, and a task retried after committing cannot insert duplicates. Some databases
    auto-commit DDL, so all DDL runs before any DML.
    """
    spark = next(iter(loads.values()))[0].sparkSession
    staging_tables = {
        table: f"{_validate_table_name(table)}_{uuid.uuid4().hex[:8]}"
        for table in loads
    }

    def prepare_load(table: str) -> tuple[DataFrame, dict[str, int]]:
        indexed_df = materialize(
            loads[table][0].withColumn("_row", monotonically_increasing_id())
        )
        return indexed_df, compute_text_widths(indexed_df)

    ddl_statements, dml_statements = [], []
    try:
        with scratch_scope(spark):
            for table, (indexed_df, widths) in map_concurrently(
                spark, loads, prepare_load
            ).items():
                df, if_exists = loads[table]
                ddl_statements += _prepare_target_table(
                    df, widths, database, table, if_exists
                )
                dml_statements += [f"DELETE FROM {table}"] * (if_exists == "refill")
                dml_statements.append(
                    _write_staging_table(
                        indexed_df, widths, database, staging_tables[table], table
                    )
                )
        execute(spark, database, ddl_statements + dml_statements)
    finally:
        created_tables = [
            name
            for name in staging_tables.values()
            if get_column_widths(spark, database, name)
        ]
        execute(spark, database, [f"DROP TABLE {name}" for name in created_tables])


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"Not a table name: {table!r}")
    return table


def _get_jdbc_dialect(spark: SparkSession, database: Database):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


def _write_table(
    df: DataFrame, widths: Mapping[str, int], database: Database, table: str
) -> None:
    """Create `table` and write `df` to it."""
    writer = df.write.format("jdbc").options(
        **database.options(),
        dbtable=table,
        batchsize=database.chunk_rows,
        numPartitions=database.connections,
    )
    if widths:
        column_defs = (
            f"{quoted(column)} VARCHAR({width})" for column, width in widths.items()
        )
        writer = writer.option("createTableColumnTypes", ", ".join(column_defs))
    writer.save(mode="errorifexists")


def _prepare_target_table(
    df: DataFrame,
    widths: Mapping[str, int],
    database: Database,
    table: str,
    if_exists: IfExists,
) -> list[str]:
    """Create the target table if it is missing; otherwise return the DDL needed to load `df` into it."""
    if if_exists not in get_args(IfExists):
        raise ValueError(f"if_exists must be one of {get_args(IfExists)}")
    spark = df.sparkSession
    dialect = _get_jdbc_dialect(spark, database)
    existing_widths = get_column_widths(spark, database, table)
    if existing_widths is None or if_exists == "fail":
        _write_table(df.limit(0), widths, database, table)
        return []
    if if_exists == "replace":
        get_jdbc_type = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.getJdbcType
        )
        fields = df._jdf.schema().fields()
        column_types = {
            column.name(): get_jdbc_type(
                column.dataType(), dialect
            ).databaseTypeDefinition()
            for column in fields
        }
        column_types |= {name: f"VARCHAR({width})" for name, width in widths.items()}
        column_defs = ", ".join(
            f"{dialect.quoteIdentifier(name)} {data_type}"
            for name, data_type in column_types.items()
        )
        return [f"DROP TABLE {table}", f"CREATE TABLE {table} ({column_defs})"]
    # Spark's Derby dialect omits the SET DATA TYPE keywords that Derby requires.
    type_prefix = "SET DATA TYPE " if database.url.startswith("jdbc:derby") else ""
    new_widths = {
        name: width
        for name, width in widths.items()
        if 0 < existing_widths.get(name, 0) < width
    }
    return [
        dialect.getUpdateColumnTypeQuery(
            table, name, f"{type_prefix}VARCHAR({new_widths[name]})"
        )
        for name in new_widths
    ]


def _write_staging_table(
    indexed_df: DataFrame,
    widths: Mapping[str, int],
    database: Database,
    staging_table: str,
    target_table: str,
) -> str:
    """Write `staging_table` and return the INSERT statement that copies its deduplicated rows to `target_table`."""
    # Spark binds null strings as CLOB, which some databases reject for VARCHAR, so stage nulls as flag columns.
    null_flags = {name: f"_null_{i}" for i, name in enumerate(widths)}
    flagged_df = indexed_df.withColumns(
        {
            flag: col(quoted(name)).isNull().cast("int")
            for name, flag in null_flags.items()
        }
    )
    staging_df = flagged_df.withColumns(
        {name: coalesce(quoted(name), lit("")) for name in widths}
    )
    _write_table(staging_df, widths, database, staging_table)

    quote_identifier = _get_jdbc_dialect(
        indexed_df.sparkSession, database
    ).quoteIdentifier
    columns = indexed_df.drop("_row").columns
    select_exprs = [
        (
            f"CASE WHEN {quote_identifier(null_flags[name])} = 0 THEN {quote_identifier(name)} END"
            if name in null_flags
            else quote_identifier(name)
        )
        for name in columns
    ]
    return (
        f"INSERT INTO {target_table} ({', '.join(map(quote_identifier, columns))}) "
        f"SELECT {', '.join(select_exprs)} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
    )


def read_jdbc_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str = "task_id",
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on the integer `partition_column`."""

    def build_reader():
        return spark.read.format("jdbc").options(
            **database.options(), fetchsize=database.chunk_rows
        )

    quoted_column = _get_jdbc_dialect(spark, database).quoteIdentifier(partition_column)
    bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {_validate_table_name(table)}"
    low, high = build_reader().option("query", bounds_query).load().first()
    partition_options = {
        "partitionColumn": partition_column,
        "lowerBound": low or 0,
        "upperBound": (high or 0) + 1,
    }
    return (
        build_reader()
        .options(dbtable=table, numPartitions=database.connections, **partition_options)
        .load()
    )
