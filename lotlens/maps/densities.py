"""Defect densities computed with native Spark aggregations over map cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    lit,
    pmod,
    posexplode_outer,
    when,
)

from lotlens.functions.numbers import share
from lotlens.maps.grids import is_measurable, marked_cells
from lotlens.maps.regions import DENSITY_NAMES, grid_regions, in_disc, polar_regions
from lotlens.schemas import WAFER_BIN_KEYS


def grid_densities(dies: DataFrame) -> DataFrame:
    """Return each grid region's marked percentage per wafer and fail bin; null if a side is under five cells."""
    regions = grid_regions(*map(col, ("row", "col", "n_rows", "n_cols")))
    percentages = [
        when(is_measurable(), 100 * (count_if(in_region) / area))
        for in_region, area in regions
    ]
    return (
        marked_cells(dies)
        .groupBy(*WAFER_BIN_KEYS, "n_rows", "n_cols")
        .agg(*(value.alias(name) for name, value in zip(DENSITY_NAMES, percentages)))
        .drop("n_rows", "n_cols")
    )


def _count_defects(
    maps: DataFrame, id_cols: Sequence[str], regions: Sequence[Column]
) -> DataFrame:
    """Return `defects` and `areas` for each square map, as arrays with one count per region.

    Areas depend only on the side length, so they are computed once per distinct `side`.
    """
    coordinates = {
        "row": expr("`index` div side"),
        "col": expr("bigint(`index` % side)"),
    }
    is_defect = col("cell") == 1
    defects = (
        maps.select(*id_cols, "side", posexplode_outer("cells").alias("index", "cell"))
        .where(is_defect | (coalesce("index", lit(0)) == 0))
        .withColumns(coordinates)
        .groupBy(*id_cols, "side")
        .agg(
            array(*(count_if(is_defect & region) for region in regions)).alias(
                "defects"
            )
        )
    )
    areas = (
        maps.select("side")
        .distinct()
        .withColumn(
            "index",
            explode_outer(expr("IF(side > 0, sequence(0, side * side - 1), NULL)")),
        )
        .withColumns(coordinates)
        .groupBy("side")
        .agg(array(*map(count_if, regions)).alias("areas"))
    )
    # Nearly all maps have the same side, so salt the skewed join key and replicate the areas for every salt value.
    n_salts = int(maps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = defects.withColumn("salt", pmod(F.hash(*id_cols), lit(n_salts)))
    return salted.join(
        areas.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS salt"),
        ["side", "salt"],
        "left",
    )


def disc_defect_rates(
    maps: DataFrame, id_cols: Sequence[str] = ("map_id", "label")
) -> DataFrame:
    """Return the on-wafer cell count, on- and off-wafer defect counts and defect rate for each square map."""
    on_wafer = in_disc(col("row"), col("col"), col("side").cast("bigint"))
    return _count_defects(maps, id_cols, [on_wafer, ~on_wafer]).selectExpr(
        *id_cols,
        "int(areas[0]) AS disc_cells",
        "int(defects[0]) AS defects",
        "int(defects[1]) AS outside_defects",
        f"{share('defects[0]', 'areas[0]')} AS defect_rate",
    )


def polar_densities(maps: DataFrame, id_cols: Sequence[str] = ("map_id",)) -> DataFrame:
    """Return the defect fraction of each concentric disc and sector per square map; 0 for a region with no cells."""
    regions = polar_regions(col("row"), col("col"), col("side").cast("bigint"))
    fractions = [
        f"{share(f'defects[{i}]', f'areas[{i}]')} AS {name}"
        for i, name in enumerate(DENSITY_NAMES)
    ]
    return _count_defects(maps, id_cols, regions).selectExpr(*id_cols, *fractions)
