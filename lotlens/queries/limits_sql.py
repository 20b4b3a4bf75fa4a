"""DuckDB reference SQL for the `limits` queries."""

from lotlens.queries.shared_sql import floor, limits, unit_yields_sql

BASELINE_UNIT_YIELDS = unit_yields_sql("die_results")

_LIMIT_KEYS = "product_type, scope, insertion, sbin"

CONTROL_LIMITS_STRICT = f"""
    SELECT {_LIMIT_KEYS}, units, mean, std, default_ub, min_ub
    FROM ({limits("die_results", "3", "CASE WHEN sbin = 0 THEN yield >= 0.6e0 ELSE yield <= 0.2e0 END")})"""

CONTROL_LIMITS_UPSERT = f"""
    SELECT {_LIMIT_KEYS}, coalesce(f.mean, s.mean) AS mean, coalesce(f.std, s.std) AS std,
           coalesce(f.min_ub, s.min_ub) AS min_ub,
           s.custom_ub, s.min_ub AS previous_min_ub,
           CASE WHEN s.family IS NULL THEN 'inserted' WHEN f.family IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM stored_limits s FULL JOIN ({limits("die_results")}) f USING ({_LIMIT_KEYS})"""

LIMIT_EDITS_MERGE = f"""
    WITH winners AS (
        SELECT * FROM limit_edits
        QUALIFY row_number() OVER (PARTITION BY {_LIMIT_KEYS} ORDER BY edited_at DESC, edit_id DESC) = 1)
    SELECT *, coalesce(custom_ub, min_ub) AS bound FROM (
        SELECT {_LIMIT_KEYS}, s.min_ub, CASE WHEN edit_id IS NULL THEN s.custom_ub ELSE w.custom_ub END AS custom_ub, edit_id,
               CASE WHEN edit_id IS NULL THEN 'kept' WHEN w.custom_ub IS NULL THEN 'cleared' ELSE 'set' END AS action
        FROM stored_limits s LEFT JOIN winners w USING ({_LIMIT_KEYS})
        UNION ALL
        SELECT {_LIMIT_KEYS}, {floor("scope")}, custom_ub, edit_id, 'inserted'
        FROM winners ANTI JOIN stored_limits USING ({_LIMIT_KEYS}) WHERE custom_ub IS NOT NULL)"""
