"""A daily heat map: the index on a regular grid, from the stations around each cell.

Which cells a station reaches depends on its position alone, so these pairs are
worked out once per station and then joined to its readings of every day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termica.functions import heat as H
from termica.functions.numbers import round2
from termica.operators.fence import fence
from termica.operators.measures import classify_heat_alerts
from termica.operators.stations import station_positions
from termica.plans.clusters import EARTH_RADIUS_KM, great_circle_km
from termica.plans.reports import heat_readings


def cells_in_reach(positions: DataFrame, cell_deg: float, radius_km: float) -> DataFrame:
    """``station_code, lat, lon, km``: every cell whose centre is within ``radius_km`` of the station.

    Candidates come from the box of latitudes and longitudes around the circle,
    on both sides of the date line; near a pole that is every longitude.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM)
    sin_reach = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi / 2))
    width = F.expr(
        f"CASE WHEN abs(latitude) + {reach}D >= 90D THEN 180D "
        f"ELSE least(180D, degrees(asin(least(1D, {sin_reach}D / cos(radians(latitude))))) + 1e-6D) END"
    )

    def cells(low: str, high: str) -> str:
        return f"sequence(CAST(floor(({low}) / {cell_deg}D) AS INT), CAST(floor(({high}) / {cell_deg}D) AS INT))"

    sides = [
        f"IF(longitude + _w + {turn}D < -180D OR longitude - _w + {turn}D > 180D, CAST(array() AS ARRAY<INT>), "
        + cells(f"greatest(longitude - _w + {turn}D, -180D)", f"least(longitude + _w + {turn}D, 180D)")
        + ")"
        for turn in (-360, 0, 360)
    ]
    boxed = positions.withColumn("_w", width).withColumn(
        "_i", F.explode(F.expr(cells(f"latitude - {reach}D", f"latitude + {reach}D")))
    )
    centres = boxed.withColumn("_j", F.explode(F.expr(f"array_distinct(concat({', '.join(sides)}))"))).withColumns(
        {"lat": (F.col("_i") + 0.5) * F.lit(cell_deg), "lon": (F.col("_j") + 0.5) * F.lit(cell_deg)}
    )
    on_earth = centres.where("abs(lat) <= 90 AND abs(lon) <= 180")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return on_earth.select("station_code", "lat", "lon", km.alias("km")).where(F.col("km") <= radius_km)


def daily_heat_map(catalog: DataFrame, fetches: DataFrame, cell_deg: float = 0.5, radius_km: float = 100.0) -> DataFrame:
    """Index and alert per day and cell: the mean over stations in reach, weighted by inverse squared distance.

    Distances under 1 km count as 1 km, so a station at a cell's centre doesn't hide the others.
    """
    readings = heat_readings(fetches, H.CORRECTED).where("heat_index_c IS NOT NULL")
    near = cells_in_reach(station_positions(catalog), cell_deg, radius_km).withColumn("_w", F.expr("1D / pow(greatest(km, 1D), 2)"))
    sums = (
        readings.select("station_code", "obs_day", "heat_index_c")
        .join(near, "station_code")
        .groupBy("obs_day", "lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.sum(F.col("heat_index_c") * F.col("_w")).alias("_sum"),
            F.sum("_w").alias("_weight"),
        )
    )
    mean = round2(F.col("_sum") / F.col("_weight")).alias("heat_index_c")
    cells = fence(sums.select("obs_day", "lat", "lon", "stations", mean), ["obs_day", "lat", "lon", "stations"])
    return classify_heat_alerts(cells, H.CORRECTED)
