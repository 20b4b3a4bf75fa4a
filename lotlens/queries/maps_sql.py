"""DuckDB reference SQL for the `maps` queries that can be expressed in SQL."""

from lotlens.queries.shared_sql import ON_KNOWN_WAFER

_WAFER_KEYS = "lot, wafer, insertion"

_POSITIONS = f"""
    placed AS (SELECT DISTINCT lot, wafer, measstep AS insertion, sbin, x, y FROM die_results
               WHERE {ON_KNOWN_WAFER} AND x IS NOT NULL AND y IS NOT NULL),
    boxes AS (SELECT {_WAFER_KEYS}, min(x) AS min_x, min(y) AS min_y, max(y) - min(y) + 1 AS n_rows,
                     max(x) - min(x) + 1 AS n_cols
              FROM placed GROUP BY ALL),
    cells AS (
        SELECT m.*, i // n_cols AS r, i % n_cols AS c, p.x IS NOT NULL AS is_marked
        FROM (SELECT *, unnest(range(n_rows * n_cols)) AS i
              FROM (SELECT DISTINCT {_WAFER_KEYS}, sbin FROM placed WHERE sbin IS NOT NULL) JOIN boxes USING ({_WAFER_KEYS})) m
        LEFT JOIN placed p ON p.lot = m.lot AND p.wafer = m.wafer AND p.insertion = m.insertion AND p.sbin = m.sbin
                          AND p.x = min_x + i % n_cols AND p.y = min_y + i // n_cols)"""

WAFER_MAP = f"""
    WITH {_POSITIONS}
    SELECT {_WAFER_KEYS}, sbin, min_x, min_y, n_rows, n_cols, count(*) FILTER (is_marked) AS marked,
           string_agg(CASE WHEN NOT is_marked THEN '0' WHEN sbin = 0 THEN '1' ELSE '2' END, '' ORDER BY i) AS cells
    FROM cells GROUP BY ALL"""

DEFECT_ONLY_MAP = f"""
    SELECT * EXCLUDE (marked, cells), length(cells) - length(replace(cells, '2', '')) AS defects,
           length(cells) - length(replace(cells, '1', '')) AS cleared, replace(cells, '1', '0') AS cells
    FROM ({WAFER_MAP})"""


def _density_columns_sql(template: str, regions: list[str]) -> str:
    return ", ".join(
        f"{template.format(region)} AS density_{index}"
        for index, region in enumerate(regions)
    )


_GRID_REGIONS = [
    "band_r = 0",
    "band_c = 4",
    "band_r = 4",
    "band_c = 0",
    *(f"band_r = {row} AND band_c = {col}" for row in (1, 2, 3) for col in (1, 2, 3)),
]

GRID_DENSITY = f"""
    WITH {_POSITIONS}
    SELECT {_WAFER_KEYS}, sbin,
           {_density_columns_sql("100 * avg(is_marked::INT) FILTER (is_large AND {})", _GRID_REGIONS)}
    FROM (SELECT *, least(n_rows, n_cols) >= 5 AS is_large, least(r // greatest(n_rows // 5, 1), 4) AS band_r,
                 least(c // greatest(n_cols // 5, 1), 4) AS band_c FROM cells WHERE sbin <> 0)
    GROUP BY ALL"""

STACKED_LOT_MAP = f"""
    WITH {_POSITIONS}
    SELECT lot, insertion, x, y, count(DISTINCT wafer) AS wafers,
           count(DISTINCT wafer) FILTER (sbin <> 0) AS failed_wafers,
           failed_wafers / wafers AS fail_rate, first(sbin ORDER BY seen DESC, sbin) FILTER (sbin <> 0) AS top_sbin
    FROM (SELECT *, count(*) OVER (PARTITION BY lot, insertion, x, y, sbin) AS seen FROM placed WHERE sbin IS NOT NULL)
    GROUP BY lot, insertion, x, y"""

DEFECT_CLUSTERS = f"""
    WITH RECURSIVE {_POSITIONS},
    failed AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY {_WAFER_KEYS}, sbin, y, x) AS cell FROM placed
    WHERE sbin <> 0),
    links AS MATERIALIZED (
        SELECT a.cell AS here, b.cell AS there FROM failed a JOIN failed b USING ({_WAFER_KEYS}, sbin)
        WHERE abs(a.x - b.x) + abs(a.y - b.y) = 1),
    reached(cell, origin) AS (
        SELECT cell, cell FROM failed
        UNION SELECT there, origin FROM reached JOIN links ON here = cell WHERE origin < there)
    SELECT *, row_number() OVER (PARTITION BY {_WAFER_KEYS}, sbin ORDER BY area DESC, first_y, first_x) AS size_rank
    FROM (SELECT {_WAFER_KEYS}, sbin, arg_min(y, cell) AS first_y, arg_min(x, cell) AS first_x, count(*) AS area,
                 max(x) - min(x) + 1 AS width, max(y) - min(y) + 1 AS height
          FROM failed JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
          GROUP BY {_WAFER_KEYS}, sbin, origin)"""

_SQUARE_CELLS = """(
    SELECT *, dx * dx + dy * dy AS squared, squared <= (side / 2 - 1) ** 2 AS on_wafer
    FROM (SELECT *, i % side - side / 2 AS dx, i // side - side / 2 AS dy
          FROM (SELECT map_id, label, side, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS i
                FROM wafer_maps)))"""

DISC_DEFECT_RATE = f"""
    SELECT map_id, label, count(*) FILTER (on_wafer) AS disc_cells, count(*) FILTER (on_wafer AND cell = 1) AS defects,
           count(*) FILTER (NOT on_wafer AND cell = 1) AS outside_defects,
           coalesce(defects / nullif(disc_cells, 0), 0) AS defect_rate
    FROM {_SQUARE_CELLS} GROUP BY map_id, label"""

_POLAR_REGIONS = [
    *(f"100 * squared < (side * {step}) ** 2" for step in range(1, 6)),
    *(
        f"floor(round(degrees(atan2(dy, dx)), 6) / 45) + 4 = {sector}"
        for sector in range(8)
    ),
]

POLAR_DENSITY = f"""
    SELECT map_id,
           {_density_columns_sql("coalesce(avg(cell) FILTER (on_wafer AND {}), 0)", _POLAR_REGIONS)}
    FROM {_SQUARE_CELLS} GROUP BY map_id"""
