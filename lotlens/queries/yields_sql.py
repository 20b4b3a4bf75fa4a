"""Expected results of the `yields` queries, expressed in DuckDB SQL."""

from lotlens.queries.shared_sql import (
    PRODUCT,
    VERDICT,
    VERSION,
    floor,
    new_dies,
    number,
    round_sql,
    with_run_keys_sql,
    yields,
)
from lotlens.schemas import READINGS

NEW_RECORDS_ANTI_JOIN = f"""
    SELECT record_id, product_type, lot, wafer, test_mode, test_program, begintimestamp, endtimestamp
    FROM ({new_dies("die_results", "loaded_runs")})"""

LOT_RUN_SUMMARY = f"""
    SELECT product_type, lot, test_mode, test_program, left(test_mode, 2) AS insertion,
           min(begintimestamp) AS begin_timestamp, max(endtimestamp) AS end_timestamp, count(*) AS dies,
           count(DISTINCT wafer) AS wafers, count(DISTINCT batch_no) AS deliveries
    FROM ({with_run_keys_sql("die_results")}) GROUP BY ALL"""

YIELD_ROLLUP = f"SELECT *, concat_ws('_', lot, wafer, site) AS scope_key FROM ({yields('die_results')})"

YIELD_OFFSET_BY_PRODUCT = f"""
    SELECT *, {VERDICT} AS pf FROM (
        SELECT y.* EXCLUDE (yield), {round_sql("y.yield")} AS yield,
               coalesce(custom_ub, min_ub, {floor("scope")}) AS bound,
               CASE WHEN custom_ub IS NOT NULL THEN 'custom' WHEN min_ub IS NOT NULL THEN 'computed' ELSE 'default' END
                   AS bound_source,
               {round_sql("bound - y.yield")} AS "offset"
        FROM ({yields("die_results")}) y LEFT JOIN stored_limits USING (product_type, scope, insertion, sbin))"""

FAIL_BIN_PARETO = """
    WITH dies AS (SELECT lot, measstep AS insertion, sbin FROM die_results
                  WHERE lot IS NOT NULL AND measstep IS NOT NULL),
    ranked AS (
        SELECT lot, insertion, sbin, count(*) AS qty,
               row_number() OVER (PARTITION BY lot, insertion ORDER BY count(*) DESC, sbin) AS place
        FROM dies WHERE sbin <> 0 GROUP BY lot, insertion, sbin)
    SELECT lot, insertion, least(place, 31) AS rank, CASE WHEN place > 30 THEN 'others' ELSE sbin::TEXT END AS bin,
           count(*) AS n_bins, sum(qty)::BIGINT AS qty, sum(qty) / any_value(total) AS yield
    FROM ranked JOIN (SELECT lot, insertion, count(*) AS total FROM dies GROUP BY ALL) USING (lot, insertion)
    GROUP BY ALL"""


def zscore_sql(value: str, window: str) -> str:
    return f"""CASE WHEN min({value}) OVER {window} < max({value}) OVER {window}
        THEN ({value} - avg({value}) OVER {window}) / stddev_samp({value}) OVER {window} ELSE 0 END"""


BATCH_ZSCORE = f"""
    SELECT record_id, product_type, tp_version,
           {", ".join(f"{zscore_sql(name, 'batch')} AS z{name[1:]}" for name in READINGS)}
    FROM (SELECT record_id, {PRODUCT} AS product_type, {VERSION} AS tp_version,
                 {", ".join(f"coalesce({number(name)}, 0) AS {name}" for name in READINGS)}
          FROM die_results WHERE sbin <> 0)
    WINDOW batch AS (PARTITION BY product_type, tp_version)"""
