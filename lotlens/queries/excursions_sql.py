"""DuckDB reference SQL for the `excursions` queries."""

from lotlens.queries.shared_sql import (
    ON_KNOWN_WAFER,
    limits,
    offsets,
    report,
    soft_bin_yields_sql,
)

WAFER_ROOT_CAUSE = report("die_results", "stored_limits")

LATEST_BATCH_EXCURSIONS = f"""
    WITH history AS (SELECT * FROM die_results WHERE batch_no < (SELECT max(batch_no) FROM die_results)),
    newest AS (SELECT * FROM die_results WHERE batch_no = (SELECT max(batch_no) FROM die_results)),
    learned AS MATERIALIZED ({limits("history")})
    {report("newest", "learned")}"""

FAILING_SITE_SHARE = f"""
    SELECT lot, wafer, insertion, sbin, site_no AS site, qty, yield, "offset",
           sum(qty) OVER (PARTITION BY lot, wafer, insertion, sbin)::BIGINT AS wafer_qty,
           100e0 * qty / wafer_qty AS share_percent
    FROM ({offsets(soft_bin_yields_sql("die_results", "site"), "stored_limits")})
    WHERE site_no IS NOT NULL AND sbin <> 0 QUALIFY "offset" < 0"""

LOT_EXCURSION_SUMMARY = f"""
    SELECT lot, insertion, wafers, good_yield, count(DISTINCT f.wafer) AS failing_wafers,
           count(*) FILTER (root_cause = 'new') AS new_rows, count(*) FILTER (root_cause = 'unknown') AS unknown_rows,
           count(*) FILTER (root_cause LIKE 'site%') AS site_rows,
           first(sbin ORDER BY "offset", sbin) AS worst_sbin, min("offset") AS worst_offset
    FROM (SELECT lot, measstep AS insertion, count(DISTINCT wafer) AS wafers,
                 count(*) FILTER (sbin = 0) / count(*) AS good_yield
          FROM die_results WHERE {ON_KNOWN_WAFER} GROUP BY ALL)
    LEFT JOIN (SELECT * FROM ({WAFER_ROOT_CAUSE}) WHERE pf = 'fail') f USING (lot, insertion)
    GROUP BY ALL"""

ORDERED_REPORT = f"""
    SELECT row_number() OVER (ORDER BY lot, wafer, sbin, insertion) AS position,
           row_number() OVER (PARTITION BY lot ORDER BY wafer, sbin, insertion) AS lot_position, *
    FROM ({WAFER_ROOT_CAUSE})"""

RETEST_RECOVERY = f"""
    SELECT lot, wafer, measstep AS insertion, sbin, count(*) AS qty,
           count(*) FILTER (record_id IN (SELECT record_id FROM retest_results WHERE sbin_run2 IS NOT NULL))
           AS retested,
           count(*) FILTER (record_id IN (SELECT record_id FROM retest_results WHERE sbin_run2 = 0)) AS recovered,
           recovered / nullif(retested, 0) AS recovery_rate
    FROM die_results WHERE {ON_KNOWN_WAFER} AND sbin <> 0 GROUP BY lot, wafer, measstep, sbin"""

PROJECTED_GOOD_DIES = f"""
    SELECT *, good_dies + recovered AS projected_good
    FROM (SELECT lot, wafer, measstep AS insertion, count(*) AS dies, count(*) FILTER (sbin = 0) AS good_dies
          FROM die_results GROUP BY ALL)
    JOIN (SELECT lot, wafer, insertion, count(*) FILTER (sbin <> 0) AS failing_bins,
                 coalesce(sum(recovered), 0)::BIGINT AS recovered
          FROM ({WAFER_ROOT_CAUSE}) LEFT JOIN ({RETEST_RECOVERY}) USING (lot, wafer, insertion, sbin)
          WHERE pf = 'fail' GROUP BY ALL) USING (lot, wafer, insertion)"""
