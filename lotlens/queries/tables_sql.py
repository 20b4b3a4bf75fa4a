"""DuckDB reference SQL for the `tables` queries."""

STAGED_CSV_ROUNDTRIP = """
    SELECT record_id, lot, wafer, x, y, site_no, sbin, hbin, producttype, begintimestamp, endtimestamp, remark, t01, t28
    FROM die_results"""

_WRITE_MODE_FILTERS = {
    "create": "batch_no < (SELECT max(batch_no) FROM die_results)",
    "append": "true",
    "fail": "true",
    "replace": "sbin <> 0",
    "truncate": "false",
}

TABLE_WRITE_MODES = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{mode}' AS mode, {mode == "fail"} AS refused, count(*) AS row_count,
               max(record_id) AS max_record_id, (SELECT count(*) FROM (DESCRIBE die_results)) AS n_columns
        FROM die_results WHERE {predicate}"""
    for step, (mode, predicate) in enumerate(_WRITE_MODE_FILTERS.items(), 1)
)

DATABASE_PUBLISH = "SELECT *, count(*) AS copies FROM loaded_runs GROUP BY ALL"

PARAMETERIZED_SQL = """
    SELECT lot, measstep AS insertion, count(*) AS dies, count(*) FILTER (sbin = 0) AS good_dies,
           max(endtimestamp) AS last_end
    FROM die_results
    WHERE left(producttype, 11) = 'DOGW440C004' AND begintimestamp >= TIMESTAMP '2024-04-01'
    AND lot <> 'x'' OR ''1''=''1'
    GROUP BY ALL"""

TABLE_PROFILE = """
    SELECT 'die_results' AS table_name, 'record_id' AS column_name, true AS present, count(*) AS row_count,
           max(record_id) AS max_value FROM die_results
    UNION ALL SELECT 'retest_results', 'sbin_run2', true, count(*), max(sbin_run2) FROM retest_results
    UNION ALL SELECT 'loaded_runs', 'task_id', true, count(*), max(task_id) FROM loaded_runs
    UNION ALL SELECT 'stored_limits', 'sbin', true, count(*), max(sbin) FROM stored_limits
    UNION ALL SELECT 'model_registry', 'entry_id', true, count(*), max(entry_id) FROM model_registry
    UNION ALL SELECT 'no_such_table', 'task_id', false, 0, NULL"""
