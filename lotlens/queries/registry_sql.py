"""DuckDB reference SQL for the `registry` queries that can be expressed in SQL."""

from lotlens.queries.shared_sql import PRODUCT, VERSION, number, same
from lotlens.queries.yields_sql import zscore_sql
from lotlens.schemas import READINGS

_LATIN1_TEXT = """array_to_string(list_transform(range(octet_length(payload)),
    lambda i: chr(('0x' || hex(payload)[2 * i + 1 : 2 * i + 2])::INT)), '')"""

FEATURE_MANIFEST_SCAN = f"""
    SELECT entry_id, position, typ, nullif(fields[list_position(header, 'column')], '') AS feature,
           nullif(fields[list_position(header, 'unit')], '') AS unit
    FROM (SELECT entry_id, typ, header, generate_subscripts(body, 1) - 1 AS position,
                 string_split(unnest(body), ';') AS fields
          FROM (SELECT entry_id, typ, regexp_split_to_array({_LATIN1_TEXT}, '\\r?\\n') AS text,
                       string_split(text[1], ';') AS header, list_filter(text[2:], lambda line: line <> '') AS body
                FROM model_registry WHERE ends_with(typ, '_training_header.csv')))"""

LATEST_MODEL_VERSION = """
    SELECT typ, entry_id, trained_at, accuracy, count(*) OVER (PARTITION BY typ) AS uploads,
           string_split(typ, '_')[1] AS product_type, string_split(typ, '_')[2] AS tp_version,
           CASE WHEN len(string_split(typ, '_')) > 2 THEN array_to_string(string_split(typ, '_')[3:], '_') END
           AS file_name
    FROM model_registry WHERE kind = 'retest'
    QUALIFY row_number() OVER (PARTITION BY typ ORDER BY trained_at DESC, entry_id DESC) = 1"""

MODEL_HISTORY = """
    SELECT entry_id, product_type, tp_version, model_type, accuracy, trained_at,
           row_number() OVER (PARTITION BY product_type, tp_version ORDER BY trained_at DESC, entry_id DESC) AS recency
    FROM model_registry WHERE product_type IS NOT NULL AND tp_version IS NOT NULL AND model_type IS NOT NULL"""

RESOLVE_MODEL = f"""
    WITH newest AS ({LATEST_MODEL_VERSION}),
    usable AS (
        SELECT m.typ, m.trained_at, m.entry_id AS model_entry_id, h.entry_id AS manifest_entry_id FROM newest m
        JOIN newest h ON ends_with(m.typ, '_VC_model.sav') AND h.typ = m.typ[:-14] || '_training_header.csv'),
    wanted AS (
        SELECT *, (SELECT typ FROM usable WHERE typ = product_type || '_' || tp_version || '_VC_model.sav') AS own
        FROM (SELECT {PRODUCT} AS product_type, {VERSION} AS tp_version, count(*) AS dies FROM die_results
              GROUP BY ALL))
    SELECT product_type, tp_version, dies, own IS NULL AS is_fallback, typ AS model_typ, model_entry_id,
           manifest_entry_id
    FROM (SELECT *, coalesce(own, (SELECT typ FROM usable ORDER BY trained_at DESC, typ LIMIT 1)) AS chosen FROM wanted)
    LEFT JOIN usable ON typ = chosen"""

_FEATURE_EXPRESSIONS = {name: number(name) for name in READINGS} | {
    name: name for name in ("wafer", "site_no", "x", "y", "hbin")
}

RETEST_FEATURE_MATRIX = f"""
    SELECT record_id, position, feature, value, {zscore_sql("value", "batch")} AS zscore
    FROM (
        SELECT record_id, d.product_type, d.tp_version, position, feature,
               coalesce(CASE feature {" ".join(f"WHEN '{name}' THEN {expr}" for name, expr in _FEATURE_EXPRESSIONS.items())}
                        WHEN 'sbin_run1' THEN sbin END, 0)::DOUBLE AS value
        FROM (SELECT *, {PRODUCT} AS product_type, {VERSION} AS tp_version FROM die_results WHERE sbin <> 0) d
        JOIN ({RESOLVE_MODEL}) m ON {same("d", "m", "product_type", "tp_version")}
        JOIN ({FEATURE_MANIFEST_SCAN}) f ON f.entry_id = m.manifest_entry_id)
    WINDOW batch AS (PARTITION BY product_type, tp_version, position)"""
