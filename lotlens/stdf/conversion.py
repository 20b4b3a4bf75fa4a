"""Convert logs into the wide CSV exports that stage 1 loads: one row per die and one column per parametric test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, sha2, substring_index

from lotlens.session import run_concurrently, materialize
from lotlens.sources import filesystem
from lotlens.sources.files import sanitize_file_name, deduplicate_files, write_files
from lotlens.stdf.results import die_table, parametric_results

# Maps each export metadata column to its source column in `die_table`.
METADATA_COLUMNS = {
    "Lot": "lot",
    "Wafer": "wafer_id",
    "ProductType": "product_type",
    "MeasStep": "insertion",
    "SubMeasStep": "''",
    "MeasCategory": "mode",
    "TestPrgName": "test_program",
    "TestPrgRev": "revision",
    "BeginTimestamp": "wafer_start",
    "EndTimestamp": "wafer_end",
    "X": "x",
    "Y": "y",
    "HBin": "hbin",
    "SBin": "sbin",
    "Site_No": "site_no",
}

# Join each log to its test list in segments of this many records, so that a very large log does not skew the join.
_RECORDS_PER_SEGMENT = 1 << 20


def _format_csv_field(value: str) -> str:
    """Return SQL that formats `value` as a CSV field. Exports cannot contain line breaks, so these become spaces."""
    text = rf"translate(coalesce(string({value}), ''), '\r\n', '  ')"
    return f"""if({text} RLIKE '[,"]', concat('"', replace({text}, '"', '""'), '"'), {text})"""


def write_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Write one export for each distinct log that has dies, and return each one's `file_name`, `bytes` and `md5`.

    File names start with the source log's name. Each `T<number>;<unit>` column holds the die's last valid test result.
    """
    spark = files.sparkSession
    logs = deduplicate_files(files)
    metadata_sql = f"concat_ws(',', {', '.join(map(_format_csv_field, METADATA_COLUMNS.values()))}) AS metadata"
    segment_sql = f"rec_idx div {_RECORDS_PER_SEGMENT} AS stretch"
    result_aggs = (
        "max_by(result, rec_idx) FILTER (WHERE result IS NOT NULL) AS result",
        "min(units) AS units",
    )
    by_die = (
        parametric_results(logs)
        .where("die_rec_idx IS NOT NULL")
        .groupBy("file_id", "die_rec_idx", "test_num")
    )
    results = (
        by_die.agg(*map(expr, result_aggs))
        .withColumnRenamed("die_rec_idx", "rec_idx")
        .selectExpr("*", segment_sql)
    )
    dies, results = run_concurrently(
        spark,
        [
            lambda: materialize(
                die_table(logs, with_ends=True).selectExpr(
                    "file_id", "rec_idx", segment_sql, metadata_sql
                )
            ),
            lambda: materialize(results),
        ],
    )
    tests = results.groupBy("file_id", "test_num").agg(
        expr("coalesce(min(units), '') AS units")
    )
    tests = materialize(
        tests.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_id ORDER BY test_num) AS position",
        )
    )
    segments = materialize(dies.select("file_id", "stretch").distinct())

    lines = _build_header_lines(segments, tests).unionByName(
        _build_die_lines(dies, results, segments, tests)
    )
    source = col("file_id").cast("string")
    base_name = sanitize_file_name(substring_index(source, "/", -1))
    file_name = format_string("%s_%s.csv", base_name, sha2(source, 256).substr(1, 16))
    filesystem.make_folder(spark, output_dir)
    return write_files(
        lines.withColumns({"file_name": file_name, "content": expr(r"line || '\n'")}),
        output_dir,
        ["rec_idx"],
    )


def _build_header_lines(segments: DataFrame, tests: DataFrame) -> DataFrame:
    header_sql = _format_csv_field("concat('T', test_num, ';', units)")
    headers = tests.groupBy("file_id").agg(
        expr(f"listagg({header_sql}, ',') WITHIN GROUP (ORDER BY position) AS titles")
    )
    logs = segments.select("file_id").distinct().join(headers, "file_id", "left")
    return logs.selectExpr(
        "file_id",
        "-1L AS rec_idx",
        f"concat_ws(',', '{','.join(METADATA_COLUMNS)}', titles) AS line",
    )


def _build_die_lines(
    dies: DataFrame, results: DataFrame, segments: DataFrame, tests: DataFrame
) -> DataFrame:
    """Build one CSV line per die, padding with commas to align each result with its test column."""
    positions = segments.join(tests.drop("units"), "file_id")
    widths = positions.groupBy("file_id", "stretch").agg(expr("max(position) AS width"))
    valid_results = results.where("result IS NOT NULL").join(
        positions, ["file_id", "stretch", "test_num"]
    )
    sorted_cells = expr("sort_array(collect_list(struct(position, result))) AS cells")
    cells = valid_results.groupBy("file_id", "rec_idx").agg(sorted_cells)
    delimiters_sql = (
        "repeat(',', cell.position - coalesce(get(cells, i - 1).position, 0))"
    )
    results_sql = f"array_join(transform(cells, (cell, i) -> {delimiters_sql} || cell.result), '')"
    padding_sql = "repeat(',', width - coalesce(element_at(cells, -1).position, 0))"
    joined = dies.join(cells, ["file_id", "rec_idx"], "left").join(
        widths, ["file_id", "stretch"], "left"
    )
    return joined.selectExpr(
        "file_id",
        "rec_idx",
        f"concat_ws('', metadata, {results_sql}, {padding_sql}) AS line",
    )
