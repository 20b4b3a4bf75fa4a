"""DuckDB reference SQL for the final output of the `streams` queries that can be expressed in SQL."""

from lotlens.queries.disposition_sql import TASK_REPORTS, build_task_ctes
from lotlens.queries.exports_sql import EXPORT_DIES
from lotlens.queries.scoring_sql import VOTES
from lotlens.queries.shared_sql import VERDICT, offsets, soft_bin_yields_sql

STREAM_BIN_YIELD = f"""
    SELECT lot, wafer, insertion, sbin, qty, yield, "offset", {VERDICT} AS pf
    FROM ({offsets(soft_bin_yields_sql("die_results", "wafer"), "stored_limits")}) WHERE sbin IS NOT NULL"""

STREAM_DISPOSITION = (
    f"WITH {EXPORT_DIES}, {build_task_ctes('export_dies')} {TASK_REPORTS}"
)

STREAM_PREDICTION_SUMMARY = f"""
    SELECT scored_at::DATE AS day, pattern, count(*) AS wafers, count(reviewed_label) AS reviewed,
           count(*) FILTER (reviewed_label = pattern) AS correct, correct / nullif(reviewed, 0) AS accuracy
    FROM {VOTES} WHERE pattern_code IS NOT NULL GROUP BY scored_at::DATE, pattern"""
