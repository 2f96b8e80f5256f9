"""Territorial comparisons between municipalities that lie close to each other."""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litlake.functions.columns import nan_to_null
from litlake.operators.joins import enrich_unique
from litlake.plans.domain import PUBLIC_NETWORK_MUNICIPAL, Sources
from litlake.plans.profiling import with_coordinates

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 100.0
AXES = ("x", "y", "z")
# A cube of the grid is cut into so many parts along each side, and the points of a part into blocks of at most so many.
PARTS_A_SIDE = 8
BLOCK_POINTS = 64


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on the sphere, the same in both directions."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.abs(a - b)) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _in_space() -> list[Column]:
    """Where a point lies, in kilometres from the centre of the Earth."""
    lon, lat = F.radians("lon"), F.radians("lat")
    places = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [(EARTH_RADIUS_KM * place).alias(axis) for axis, place in zip(AXES, places)]


def _blocks(placed: DataFrame, group: str, name: str, value: str, cube_km: float) -> DataFrame:
    """The points in blocks of near ones, each with its sums and a ball that holds it.

    A block lies in one part of a cube of the grid. Its size is bounded, also where many points share one place.
    """
    part_km = cube_km / PARTS_A_SIDE
    part = [group, *[f"part_{axis}" for axis in AXES]]
    parted = placed.select("*", *[F.floor(F.col(axis) / part_km).alias(f"part_{axis}") for axis in AXES])
    rank = F.row_number().over(Window.partitionBy(*part).orderBy("lon", "lat", name))
    x, y, z = ((F.max(axis) - F.min(axis)) / 2 for axis in AXES)
    blocks = parted.withColumn("block", F.floor((rank - 1) / BLOCK_POINTS)).groupBy(*part, "block").agg(
        F.collect_list(F.struct(name, value, "lon", "lat")).alias("members"),
        F.count("*").alias("points"), F.count(value).alias("valued"), F.sum(value).alias("total"),
        F.min(name).alias("first_name"), F.max(name).alias("last_name"),
        *[((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES],
        # A millimetre more makes up for rounding.
        (F.sqrt(x * x + y * y + z * z) + 1e-6).alias("radius"),
    )
    return blocks.select("*", *[F.floor(F.col(f"part_{axis}") / PARTS_A_SIDE).alias(f"cube_{axis}") for axis in AXES])


def neighbour_means(points: DataFrame, group: str, name: str, value: str, within_km: float) -> DataFrame:
    """Per (``group``, ``name``), the number of other points of the group within a distance, and their mean ``value``.

    Rows of one name must share one place. A point without neighbours is left out.

    A grid join: the cubes are a little wider than twice the distance, so all that is near a
    point lies in eight of them. There it meets blocks of points. A block that is near as a
    whole counts by its sums, and only one at the edge is opened. So where points lie
    close together, the work grows much less than the number of pairs.
    """
    placed = points.where(F.col(name).isNotNull()).select(group, name, value, "lon", "lat", *_in_space())
    cube_km = 2.01 * within_km
    steps = F.array(*[F.struct(*[F.lit(d).alias(axis) for d, axis in zip(step, AXES)]) for step in product((0, 1), repeat=3)])
    around = placed.withColumn("step", F.explode(steps)).select(
        group, name, "lon", "lat", *AXES,
        *[(F.floor(F.col(axis) / cube_km - 0.5) + F.col(f"step.{axis}")).alias(f"cube_{axis}") for axis in AXES],
    )
    a, b = around.alias("a"), _blocks(placed, group, name, value, cube_km).alias("b")
    same_cube = reduce(and_, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (group, *[f"cube_{axis}" for axis in AXES])])

    # Distances straight through the Earth are quick to compute and decide all but the edge.
    x, y, z = (F.col(f"a.{axis}") - F.col(f"b.{axis}") for axis in AXES)
    away, radius = F.sqrt(x * x + y * y + z * z), F.col("b.radius")
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(within_km / EARTH_RADIUS_KM, math.pi) / 2)
    may_hold_itself = (away <= radius) & F.col(f"a.{name}").between(F.col("first_name"), F.col("last_name"))
    opened = (away + radius > reach) | may_hold_itself
    met = a.join(b, same_cube & (away <= reach + radius)).select(
        F.col(f"a.{group}").alias("g"), F.col(f"a.{name}").alias("n"), F.col("a.lon").alias("x"), F.col("a.lat").alias("y"),
        "points", "valued", "total", F.explode_outer(F.when(opened, F.col("members"))).alias("one"),
    )
    whole, one = F.col("one").isNull(), F.col("one").getField
    close = great_circle_km(F.col("x"), F.col("y"), one("lon"), one("lat")) <= within_km
    return met.where(whole | ((F.col("n") != one(name)) & close)).groupBy(F.col("g").alias(group), F.col("n").alias(name)).agg(
        F.sum(F.when(whole, F.col("points")).otherwise(1)).alias("neighbours"),
        F.try_divide(
            F.sum(F.when(whole, F.col("total")).otherwise(one(value))),
            F.sum(F.when(whole, F.col("valued")).otherwise(one(value).isNotNull().cast("int"))),
        ).alias("neighbour_mean"),
    )


def neighbour_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's public-network rate beside the mean rate of those within 100 km."""
    src = Sources(spark, source_dir)
    rated = src.municipio.select("id_municipio", "ano", "rede", nan_to_null("taxa_alfabetizacao").alias("rate"))
    rated = rated.where((F.col("rede") == PUBLIC_NETWORK_MUNICIPAL) & F.col("rate").isNotNull()).drop("rede")
    points = enrich_unique(rated, with_coordinates(src.diretorio_municipio), "id_municipio", ["lon", "lat", "valid"]).where("valid")
    means = neighbour_means(points, "ano", "id_municipio", "rate", NEIGHBOUR_KM)
    return points.join(means, ["ano", "id_municipio"], "left").select(
        "id_municipio", "ano", "rate", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
        "neighbour_mean", (F.col("rate") - F.col("neighbour_mean")).alias("gap"),
    )


# Reference SQL (DuckDB dialect): every pair of municipalities of a year.
_POINT = "regexp_extract(centroide, '^POINT *\\((-?[0-9]+(?:\\.[0-9]+)?) +(-?[0-9]+(?:\\.[0-9]+)?)\\)$', {})"
NEIGHBOUR_GAP_SQL = f"""
WITH p AS (
    SELECT m.id_municipio, m.ano, m.taxa_alfabetizacao AS rate,
           TRY_CAST({_POINT.format(1)} AS DOUBLE) AS lon, TRY_CAST({_POINT.format(2)} AS DOUBLE) AS lat
    FROM municipio m JOIN diretorio_municipio d USING (id_municipio)
    WHERE m.rede = '6' AND NOT isnan(m.taxa_alfabetizacao)
), v AS (SELECT * FROM p WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
SELECT a.id_municipio, a.ano, a.rate, count(b.rate)::BIGINT AS neighbours, avg(b.rate) AS neighbour_mean, a.rate - avg(b.rate) AS gap
FROM v a LEFT JOIN v b ON a.ano = b.ano AND a.id_municipio <> b.id_municipio
 AND 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - b.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 100
GROUP BY a.id_municipio, a.ano, a.rate
"""
