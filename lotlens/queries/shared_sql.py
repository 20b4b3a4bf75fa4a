"""Shared helpers for the DuckDB reference SQL. Each function returns a SELECT statement or a SQL expression."""

from lotlens.schemas import READINGS

PRODUCT = "left(producttype, 11)"
VERSION = "replace(testprgrev, '.', '')"
TEST_MODE = """concat(measstep, submeasstep, CASE meascategory
    WHEN 'PRODUCTIVE' THEN 'P' WHEN 'ENGINEERING' THEN 'E' WHEN 'ANALYSIS' THEN 'X' ELSE meascategory END)"""
ON_KNOWN_WAFER = "lot IS NOT NULL AND wafer IS NOT NULL AND measstep IS NOT NULL"
READING_LIST = ", ".join(READINGS)


def round_sql(expr: str) -> str:
    return f"(round_even(({expr}) * 1e5, 0) / 1e5 + 0e0)"


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def same(left: str, right: str, *join_keys: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


def with_run_keys_sql(dies: str) -> str:
    return f"SELECT *, {PRODUCT} AS product_type, {TEST_MODE} AS test_mode, testprgname AS test_program FROM {dies}"


def new_dies(dies: str, loaded_runs: str) -> str:
    return f"""
        SELECT * FROM ({with_run_keys_sql(dies)}) d WHERE NOT EXISTS (
            SELECT 1 FROM {loaded_runs} r
            WHERE {same("d", "r", "product_type", "lot", "test_mode", "test_program")}
              AND r.begin_timestamp <= d.begintimestamp AND r.end_timestamp >= d.endtimestamp)"""


def runs(dies_with_run_keys: str) -> str:
    return f"""
        SELECT product_type, lot, test_mode, test_program, min(begintimestamp) AS begin_timestamp,
               max(endtimestamp) AS end_timestamp, count(*) AS new_dies
        FROM {dies_with_run_keys} GROUP BY ALL"""


def yields(dies: str) -> str:
    scopes = {
        "lot": ("NULL::INT", "NULL::INT"),
        "wafer": ("wafer", "NULL::INT"),
        "site": ("wafer", "site_no"),
    }
    scoped_dies = " UNION ALL ".join(
        f"""SELECT '{scope}' AS scope, lot, {wafer} AS wafer, {site} AS site, measstep AS insertion, sbin, hbin,
                   {PRODUCT} AS product_type FROM {dies}"""
        for scope, (wafer, site) in scopes.items()
    )
    return f"""
        SELECT *, sum(qty) OVER (PARTITION BY scope, lot, wafer, site, insertion, sbin)::DOUBLE
                  / sum(qty) OVER (PARTITION BY scope, lot, wafer, site, insertion) AS yield
        FROM (SELECT *, count(*) AS qty FROM ({scoped_dies}) GROUP BY ALL)"""


def unit_yields_sql(dies: str, predicate: str | None = None) -> str:
    predicate = predicate or "NOT (sbin = 0 AND yield > 0.2e0 AND yield < 0.6e0)"
    return f"""
        SELECT p.product_type, scope, insertion, sbin, count(*) AS "rows", avg(yield) AS unit_yield,
               CASE scope WHEN 'lot' THEN lot WHEN 'wafer' THEN wafer::TEXT ELSE site::TEXT END AS unit
        FROM ({yields(dies)}) y
        JOIN (SELECT DISTINCT lot, left({TEST_MODE}, 2) AS insertion, {PRODUCT} AS product_type
              FROM {dies} WHERE producttype IS NOT NULL) p USING (lot, insertion)
        WHERE sbin IS NOT NULL AND (scope = 'lot' OR wafer IS NOT NULL)
          AND (scope <> 'site' OR site IS NOT NULL) AND ({predicate})
        GROUP BY ALL"""


def limits(
    dies: str,
    sigma: str = "CASE scope WHEN 'site' THEN 7 ELSE 6 END",
    predicate: str | None = None,
) -> str:
    return f"""
        SELECT 'FAM1' AS family, product_type, scope, insertion, sbin, units, NULL::DOUBLE AS custom_ub,
               {round_sql("mean")} AS mean, {round_sql("std")} AS std, {round_sql("ub")} AS default_ub,
               'mean + (mean * 0.01 + std * ' || sigma || ')' AS default_ub_formula,
               {round_sql(f"greatest(ub, {floor('scope')})")} AS min_ub
        FROM (SELECT *, mean + (mean * 0.01e0 + std * sigma) AS ub FROM (
            SELECT product_type, scope, insertion, sbin, {sigma} AS sigma, count(*) AS units,
                   avg(unit_yield) AS mean, coalesce(stddev_samp(unit_yield), 0) AS std
            FROM ({unit_yields_sql(dies, predicate)}) GROUP BY product_type, scope, insertion, sbin))"""


def floor(scope_col: str) -> str:
    return f"CASE {scope_col} WHEN 'site' THEN 0.15e0 ELSE 0.01e0 END"


def offsets(bin_yields: str, stored_limits: str) -> str:
    """Build a query for each yield's offset from its upper bound.

    `bin_yields` must have `scope`, `insertion`, `sbin` and unrounded `yield` columns.
    """
    return f"""
        SELECT y.* EXCLUDE (yield), {round_sql("y.yield")} AS yield,
               {round_sql(f"coalesce(b.custom_ub, b.min_ub, {floor('y.scope')}) - y.yield")} AS "offset"
        FROM {bin_yields} y LEFT JOIN (
            SELECT * FROM {stored_limits}
            QUALIFY row_number() OVER (PARTITION BY scope, insertion, sbin ORDER BY product_type) = 1
        ) b ON b.scope = y.scope AND b.insertion = y.insertion AND b.sbin = y.sbin"""


def soft_bin_yields_sql(dies: str, scope: str) -> str:
    group_keys = "lot, wafer, measstep" + (", site_no" if scope == "site" else "")
    return f"""(
        SELECT '{scope}' AS scope, {group_keys}, measstep AS insertion, sbin, count(*) AS qty,
               count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY {group_keys}) AS yield
        FROM {dies} WHERE {ON_KNOWN_WAFER} GROUP BY {group_keys}, sbin)"""


VERDICT = """CASE WHEN "offset" < 0 THEN 'fail' ELSE 'pass' END"""


def report(dies: str, stored_limits: str, known_limits: str | None = None) -> str:
    """Build the excursion report query using the bounds in `stored_limits`.

    A bin is reported as new if `known_limits` (default: `stored_limits`) has no site limit for it.
    """
    return f"""
        SELECT lot, wafer, insertion, sbin, qty, yield, "offset", {VERDICT} AS pf,
               CASE WHEN "offset" >= 0 THEN 'NA'
                    WHEN NOT EXISTS (SELECT 1 FROM {known_limits or stored_limits} k
                                     WHERE k.scope = 'site' AND k.insertion = w.insertion AND k.sbin = w.sbin)
                                     THEN 'new'
                    ELSE coalesce(sites, 'unknown') END AS root_cause
        FROM ({offsets(soft_bin_yields_sql(dies, "wafer"), stored_limits)}) w
        LEFT JOIN (
            SELECT lot, wafer, insertion, sbin,
                   string_agg('site' || site_no || ' ' || qty || 'qty', ', ' ORDER BY site_no) AS sites
            FROM ({offsets(soft_bin_yields_sql(dies, "site"), stored_limits)}) WHERE site_no IS NOT NULL AND "offset" < 0
            GROUP BY ALL
        ) USING (lot, wafer, insertion, sbin)
        WHERE sbin IS NOT NULL AND (sbin = 0 OR "offset" < 0)"""
