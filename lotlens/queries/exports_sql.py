"""DuckDB reference SQL for the `exports` queries."""

from lotlens.queries.exports import MANIFEST_FEATURES
from lotlens.queries.shared_sql import PRODUCT, VERSION, number

_CORE_COLUMNS = """['begintimestamp', 'endtimestamp', 'hbin', 'lot', 'meascategory', 'measstep', 'producttype', 'sbin',
            'site_no', 'submeasstep', 'testprgname', 'wafer']"""


def _split_fields_sql(line: str) -> str:
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


PARSED_FILES = f"""
    files AS (
        SELECT *, list_transform(raw_names, lambda name: split_part(lower(name), ';', 1)) AS names
        FROM (SELECT file_id, batch_no, content, {_split_fields_sql("text[1]")} AS raw_names,
                     list_filter(text[2:], lambda line: line <> '') AS body
              FROM (SELECT *, regexp_split_to_array(content, '\\r?\\n') AS text FROM export_files))),
    usable AS (SELECT * FROM files WHERE list_unique(names) = len(names) AND list_has_all(names, {_CORE_COLUMNS})),
    lines AS (
        SELECT file_id, line_no, {_split_fields_sql("line")} AS fields
        FROM (SELECT file_id, unnest(body) AS line, generate_subscripts(body, 1) AS line_no FROM files))"""


def _text_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _typed_field_sql(name: str, pattern: str, data_type: str) -> str:
    field_sql = _text_field_sql(name)
    return f"CASE WHEN regexp_full_match({field_sql}, '{pattern}') THEN try_cast({field_sql} AS {data_type}) END AS {name}"


_INTEGER_FIELDS = [
    _typed_field_sql(name, "[+-]?[0-9]+", "INT")
    for name in ("wafer", "site_no", "x", "y", "sbin", "hbin")
]
_TIMESTAMP_FIELDS = [
    _typed_field_sql(
        name,
        "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}",
        "TIMESTAMP",
    )
    for name in ("begintimestamp", "endtimestamp")
]
_TEXT_FIELDS = [
    f"{_text_field_sql(name)} AS {name}"
    for name in (
        "lot",
        "producttype",
        "measstep",
        "submeasstep",
        "meascategory",
        "testprgname",
        "testprgrev",
    )
]

EXPORT_DIES = f"""{PARSED_FILES},
    export_dies AS MATERIALIZED (
        SELECT file_id, batch_no, line_no, {", ".join(_INTEGER_FIELDS + _TIMESTAMP_FIELDS + _TEXT_FIELDS)} FROM usable
        JOIN lines USING (file_id))"""

EXPORT_DIE_SCAN = f"""
    WITH {EXPORT_DIES}
    SELECT * EXCLUDE (batch_no, producttype), left(producttype, 11) AS product_type FROM export_dies"""

_COLUMNS = """(SELECT file_id, generate_subscripts(names, 1) AS position, unnest(raw_names) AS raw_name,
                      unnest(names) AS clean_name FROM {})"""

EXPORT_COLUMN_CATALOG = f"""
    WITH {PARSED_FILES},
    counted AS (
        SELECT c.*, count(*) FILTER (fields[position] <> '') AS filled
        FROM {_COLUMNS.format("files")} c LEFT JOIN lines USING (file_id) GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides,
           CASE WHEN filled > 0 THEN row_number() OVER (
               PARTITION BY file_id, filled > 0
               ORDER BY list_position(['lbin_p', 'lbin_p_name', 'hbin', 'sbin', 'site_no'], clean_name) NULLS FIRST,
               position
           ) END AS new_position
    FROM counted"""

EXPORT_PARAMETER_TABLE = f"""
    WITH {PARSED_FILES}
    SELECT file_id, line_no, clean_name AS parameter, fields[position] AS raw_value,
           {number("fields[position]")} AS value
    FROM {_COLUMNS.format("usable")} JOIN lines USING (file_id)
    WHERE raw_name LIKE '%;%' AND clean_name NOT IN ('begintimestamp', 'endtimestamp') AND fields[position] <> ''"""

EXPORT_FILE_AUDIT = f"""
    WITH {PARSED_FILES},
    measured AS (
        SELECT file_id, len(names) AS n_columns, len(body) AS n_lines, list_unique(names) < len(names) AS collides,
               (SELECT count(*) FROM lines WHERE lines.file_id = files.file_id AND len(fields) < len(names))
                       AS short_lines,
               array_to_string(list_filter({_CORE_COLUMNS}, lambda name: NOT list_contains(names, name)), ',') AS missing,
               min(file_id) OVER (PARTITION BY content) AS first_file_id
        FROM files)
    SELECT * EXCLUDE (collides),
           CASE WHEN collides THEN 'name_collision' WHEN missing <> '' THEN 'missing_column'
                WHEN n_lines = 0 THEN 'no_dies'
                WHEN first_file_id <> file_id THEN 'resent' ELSE 'ok' END AS status
    FROM measured"""

_FEATURE_FIELD = (
    "fields[list_position(names, if(feature = 'sbin_run1', 'sbin', feature))]"
)

EXPORT_FEATURE_MATRIX = f"""
    WITH {EXPORT_DIES},
    manifest AS (SELECT unnest({list(MANIFEST_FEATURES)}) AS feature, unnest(range({len(MANIFEST_FEATURES)})) AS position),
    cells AS (
        SELECT file_id, line_no, position, feature, {PRODUCT} AS product, {VERSION} AS version,
               coalesce({number(_FEATURE_FIELD)}, 0) AS value
        FROM export_dies JOIN usable USING (file_id) JOIN lines USING (file_id, line_no), manifest WHERE sbin <> 0)
    SELECT file_id, line_no, position, feature, value,
           if(min(value) OVER same < max(value) OVER same,
              (value - avg(value) OVER same) / stddev_samp(value) OVER same, 0) AS zscore
    FROM cells WINDOW same AS (PARTITION BY product, version, position)"""
