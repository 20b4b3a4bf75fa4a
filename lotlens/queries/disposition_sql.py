"""DuckDB reference SQL for the `disposition` queries, excluding the columns populated by models."""

from lotlens.queries.exports_sql import EXPORT_DIES
from lotlens.queries.shared_sql import limits, new_dies, offsets, report, runs, yields

# SQL cannot loop over deliveries, so the task chain is unrolled for this many.
DELIVERIES = 6

_NEXT_TASK_ID = "(SELECT coalesce(max(task_id), 0) + 1 FROM loaded_runs)"
_NEW_EXPORT_DIES = (
    f"{EXPORT_DIES}, fresh AS MATERIALIZED ({new_dies('export_dies', 'loaded_runs')})"
)

LOT_INFO_LOAD = f"WITH {_NEW_EXPORT_DIES} SELECT {_NEXT_TASK_ID} AS task_id, 'wafer' AS package, * FROM ({runs('fresh')})"

LOT_DATA_LOAD = f"SELECT {_NEXT_TASK_ID} AS task_id, * FROM ({offsets(f'({yields("die_results")})', 'stored_limits')})"

LOT_STATS_REFRESH = f"SELECT * EXCLUDE (units) FROM ({limits('die_results')})"

REPORT_OF_ALL_DIES = f"SELECT {_NEXT_TASK_ID} AS task_id, * FROM ({report('die_results', 'stored_limits')})"

REPORT_OF_EXPORTS = f"""
    WITH {_NEW_EXPORT_DIES}, rebuilt AS MATERIALIZED ({limits("fresh")})
    SELECT {_NEXT_TASK_ID} AS task_id, * FROM ({report("fresh", "stored_limits", "rebuilt")})"""


def build_task_ctes(dies_table: str) -> str:
    """Build the CTEs for each delivery n: `fresh_n` (new dies), `added_n` (ledger rows), `limits_n` (resulting limits)."""
    ctes = [
        "ledger_0 AS (SELECT * FROM loaded_runs)",
        "limits_0 AS (SELECT * FROM stored_limits)",
    ]
    for n in range(1, DELIVERIES + 1):
        delivery_sql = f"(SELECT * FROM {dies_table} WHERE batch_no = {n})"
        previous_ledger = f"ledger_{n - 1}"
        ctes += [
            f"fresh_{n} AS MATERIALIZED ({new_dies(delivery_sql, previous_ledger)})",
            f"task_{n} AS MATERIALIZED (SELECT coalesce(max(task_id), 0) + 1 task_id, {n} batch_no FROM {previous_ledger})",
            f"added_{n} AS MATERIALIZED (SELECT * FROM task_{n}, ({runs(f'fresh_{n}')}))",
            f"ledger_{n} AS MATERIALIZED (SELECT * FROM {previous_ledger} UNION ALL BY NAME SELECT * FROM added_{n})",
            f"""limits_{n} AS MATERIALIZED (({limits(f"fresh_{n}")}) UNION ALL BY NAME
                    SELECT * FROM limits_{n - 1} WHERE NOT EXISTS (SELECT 1 FROM fresh_{n}))""",
        ]
    return ",\n".join(ctes)


TASK_REPORTS = " UNION ALL ".join(
    f"SELECT * FROM task_{n}, ({report(f'fresh_{n}', f'limits_{n - 1}', f'limits_{n}')})"
    for n in range(1, DELIVERIES + 1)
)

INCREMENTAL_RUN_LEDGER = f"""
    WITH {build_task_ctes("die_results")}
    {" UNION ALL ".join(f"SELECT * FROM added_{n}" for n in range(1, DELIVERIES + 1))}"""

INCREMENTAL_DISPOSITION = f"WITH {build_task_ctes('die_results')} {TASK_REPORTS}"

_STORED_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT task_id, lot, true AS is_run FROM added_{n} UNION ALL BY NAME
        SELECT task_id, lot, scope, qty FROM task_{n}, ({yields(f"fresh_{n}")})"""
    for n in range(1, DELIVERIES + 1)
)

DATABASE_DISPOSITION = f"""
    WITH {build_task_ctes("die_results")}
    SELECT task_id, lot, count(is_run) AS runs, (sum(qty) FILTER (scope = 'lot'))::BIGINT AS dies,
           count(scope) AS yield_rows, count(pf) AS report_rows, count(*) FILTER (pf = 'fail') AS failing_rows,
           min("offset") AS worst_offset, max(length(root_cause)) AS longest_cause,
           (SELECT count(*) FROM limits_{DELIVERIES}) AS limit_rows
    FROM ({_STORED_ROWS} UNION ALL BY NAME SELECT task_id, lot, pf, "offset", root_cause FROM ({TASK_REPORTS}))
    GROUP BY task_id, lot"""
