"""Comparisons of stations with each other, with their surroundings and over the years.

Readings are reduced to one row per station and day, month or year before
anything is joined, so a station with very many readings weighs no more in a
join than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.stations import SUMMARY_COLUMNS, select_elements, summarize, with_means

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 100.0
PLAUSIBLE = (-1000, 1000)  # tenths of a degree
AREA_DEGREES = 2
BLOCK_AREAS = 3  # areas on each side of a block
CELL_DEGREES = 5
BAND_METRES = 500


def located(stations: DataFrame) -> DataFrame:
    """Stations whose position is known."""
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("station_id", "latitude", "longitude")


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance of two positions in degrees along the surface of a sphere."""
    half_lat = (F.radians(other_latitude) - F.radians(latitude)) / 2
    half_lon = (F.radians(other_longitude) - F.radians(longitude)) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearby_pairs(stations: DataFrame, distance_km: float = NEIGHBOUR_KM) -> DataFrame:
    """(station_id, neighbour_id, km) of different stations within a great-circle distance.

    Positions are points in space, kept in cubes as wide as the distance, so a
    neighbour lies in the same cube or in one of the 26 around it. That holds
    across the date line and at the poles, where a grid of degrees would not do.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM,
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }
    points = located(stations).withColumns(axes).withColumns({f"cube_{a}": F.floor(F.col(a) / distance_km) for a in axes})
    cubes = [f"cube_{a}" for a in axes]
    around = points.select(F.col("station_id").alias("neighbour_id"), *(F.col(c).alias(f"other_{c}") for c in ("latitude", "longitude")), *cubes)
    for cube in cubes:
        around = around.withColumn(cube, F.explode(F.array(*(F.col(cube) + step for step in (-1, 0, 1)))))
    pairs = points.join(around, cubes).where("station_id != neighbour_id")
    km = great_circle_km(*(F.col(c) for c in ("latitude", "longitude", "other_latitude", "other_longitude")))
    return pairs.select("station_id", "neighbour_id", km.alias("km")).where(F.col("km") <= distance_km)


def daily_values(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    """(station_id, obs_date, value): mean of a station's readings of one element on a day."""
    return select_elements(obs, [element]).groupBy("station_id", "obs_date").agg(F.avg("value").alias("value"))


def areas_of_use(stations: DataFrame, distance_km: float = NEIGHBOUR_KM) -> DataFrame:
    """(station_id, area, home, latitude, longitude): the areas in which a station's values are needed.

    These are its own (``home``) and those of its neighbours. Stations without
    neighbours are left out.
    """
    cell = F.struct(*(F.floor(F.col(c) / AREA_DEGREES).alias(c) for c in ("latitude", "longitude")))
    places = located(stations).withColumn("own", cell)
    pairs = nearby_pairs(stations, distance_km).join(places.select("station_id", F.col("own").alias("area")), "station_id")
    used = pairs.select(F.explode(F.array("station_id", "neighbour_id")).alias("station_id"), "area").distinct()
    return used.join(places, "station_id").select("station_id", "area", (F.col("area") == F.col("own")).alias("home"), "latitude", "longitude")


def blocks_of_use(stations: DataFrame, distance_km: float = NEIGHBOUR_KM) -> DataFrame:
    """(station_id, latitude, longitude, block, areas): the blocks of areas that need a station's values, and which ``areas`` of them do."""

    def number(side: int) -> Column:
        """One number for each square of ``side`` by ``side`` areas, which takes less room than both coordinates."""
        return 360 * F.floor(F.col("area")["latitude"] / side) + F.floor(F.col("area")["longitude"] / side)

    used = areas_of_use(stations, distance_km).groupBy("station_id", "latitude", "longitude", number(BLOCK_AREAS).alias("block"))
    return used.agg(F.collect_list(F.struct(number(1).alias("area"), "home")).alias("areas"))


def nearby_departures(days: DataFrame, stations: DataFrame, distance_km: float = NEIGHBOUR_KM) -> DataFrame:
    """(block, area, year, station_id, obs_date, departure, neighbours): a day's value minus the median of
    the values of the ``neighbours``, for every day on which there are any.

    Values move once to each block of areas, mostly to one, and only there are
    copied to the areas that need them. A block's year stays in one partition, by
    which results can be grouped.
    """
    # with a given number, Spark doesn't merge partitions by their size before the copies are made
    partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # this short list is made in tasks of its own, so it takes no memory from those that join the values
    blocks = blocks_of_use(stations, distance_km).repartition("station_id", "block")
    placed = days.join(blocks, "station_id").withColumn("year", F.year("obs_date")).repartition(partitions, "block", "year")
    placed = placed.select("block", "year", "station_id", "obs_date", "value", "latitude", "longitude", F.inline("areas"))
    reading = F.struct("station_id", "value", "latitude", "longitude", "home")
    together = placed.groupBy("block", "area", "year", "obs_date").agg(F.collect_list(reading).alias("readings"))

    def others(a: Column) -> Column:
        def near(b: Column) -> Column:
            km = great_circle_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
            return (a["station_id"] != b["station_id"]) & (km <= distance_km)

        return F.struct(a["station_id"].alias("station_id"), a["value"].alias("value"), F.filter("readings", near).alias("near"))

    compared = together.select("block", "area", "year", "obs_date", F.inline(F.transform(F.filter("readings", lambda a: a["home"]), others)))
    values = compared.where(F.size("near") > 0).withColumn("values", F.sort_array("near.value"))
    return values.select(
        "block", "area", "year", "station_id", "obs_date", (F.col("value") - _median(F.col("values"))).alias("departure"), F.col("near.station_id").alias("neighbours")
    )


def neighbour_departures(compared: DataFrame) -> DataFrame:
    """(station_id, obs_date, departure): a day's value minus the median of the neighbours' values."""
    days = compared.groupBy("station_id", "obs_date").agg(F.first("value").alias("value"), F.median("neighbour_value").alias("median"))
    return days.select("station_id", "obs_date", (F.col("value") - F.col("median")).alias("departure"))


def neighbour_check(departures: DataFrame) -> DataFrame:
    """How far each station's days lie from those of its neighbours; large medians point to faulty or misplaced stations.

    ``departures`` are those of ``nearby_departures``; each year becomes one row
    before a station's years are brought together.
    """
    greatest = F.max(F.abs("departure")).alias("greatest")
    years = departures.groupBy("block", "area", "year", "station_id").agg(F.collect_list("departure").alias("days"), F.collect_set("neighbours").alias("used"), greatest)
    years = years.withColumn("used", F.array_distinct(F.flatten("used")))
    all_years = years.groupBy("station_id").agg(
        F.flatten(F.collect_list("days")).alias("days"), F.flatten(F.collect_list("used")).alias("used"), F.max("greatest").alias("max_departure"),
    ).withColumn("days", F.sort_array("days"))
    return all_years.select(
        "station_id", F.size(F.array_distinct("used")).cast("long").alias("n_neighbours"), F.size("days").cast("long").alias("n_days"),
        _median(F.col("days")).alias("median_departure"), "max_departure",
    )


def station_breaks(compared: DataFrame) -> DataFrame:
    """The year from which a station reads differently against its neighbours, as after a move or with a new instrument.

    A station's years are split in two so that each side lies closest to its own
    mean; ``shift`` is the later mean less the earlier. Stations compared in
    fewer than three years are left out. Of equally good splits the first counts.
    """
    return departure_breaks(neighbour_departures(compared))


def departure_breaks(departures: DataFrame) -> DataFrame:
    """``station_breaks`` of daily departures from the neighbours."""
    yearly = departures.groupBy("station_id", F.year("obs_date").alias("year")).agg(F.avg("departure").alias("value"))
    station = Window.partitionBy("station_id")  # one row a year
    before = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # sums of values around zero keep their last digits
    splits = yearly.withColumn("value", F.col("value") - F.avg("value").over(station)).select(
        "station_id", "year",
        F.count("*").over(station).alias("n_years"), F.count("*").over(before).alias("n_earlier"),
        F.sum("value").over(station).alias("total"), F.sum("value").over(before).alias("earlier"),
        F.sum(F.col("value") * F.col("value")).over(station).alias("squares"),
    ).where("n_years >= 3 AND n_earlier > 0")
    n_later, later = F.col("n_years") - F.col("n_earlier"), F.col("total") - F.col("earlier")
    unexplained = F.col("squares") - F.pow("earlier", F.lit(2)) / F.col("n_earlier") - F.pow(later, F.lit(2)) / n_later
    shift = F.round(later / n_later - F.col("earlier") / F.col("n_earlier"), 6)
    best = F.min(F.struct(F.round(unexplained, 6).alias("unexplained"), "year", "n_years", shift.alias("shift"))).alias("best")
    return splits.groupBy("station_id").agg(best).select("station_id", "best.n_years", F.col("best.year").alias("break_year"), "best.shift")


def station_breaks_of(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """``station_breaks`` of plausible daily TMAX values, against stations within 100 km."""
    return departure_breaks(nearby_departures(daily_values(obs.where(F.col("value").between(*PLAUSIBLE))), stations))


def _median(sorted_values: Column) -> Column:
    """Median of an array in ascending order."""
    n = F.size(sorted_values)
    return (F.get(sorted_values, F.floor((n - 1) / 2).cast("int")) + F.get(sorted_values, F.floor(n / 2).cast("int"))) / 2


def temperature_trends(obs: DataFrame) -> DataFrame:
    """Theil-Sen slope of the yearly means per station and element, which single odd years hardly move.

    A station has one mean a year, so its slopes between all pairs of years stay few.
    """
    yearly = select_elements(obs).groupBy("station_id", "element", "year").agg(F.avg("value").alias("mean"))
    series = yearly.groupBy("station_id", "element").agg(F.array_sort(F.collect_list(F.struct("year", "mean"))).alias("s"))
    slopes = F.flatten(F.transform("s", lambda a: F.transform(
        F.filter("s", lambda b: b["year"] > a["year"]), lambda b: (b["mean"] - a["mean"]) / (b["year"] - a["year"]),
    )))
    return series.where(F.size("s") > 1).select(
        "station_id", "element", F.col("s")[0]["year"].alias("first_year"), F.element_at("s", -1)["year"].alias("last_year"),
        F.size("s").cast("long").alias("n_years"), _median(F.array_sort(slopes)).alias("trend"),
    )


def station_anomalies(obs: DataFrame) -> DataFrame:
    """(station_id, element, year, anomaly): how far a year's readings lie from what the station reads in the same months of all years."""
    plausible = select_elements(obs).where(F.col("value").between(*PLAUSIBLE))
    months = plausible.groupBy("station_id", "element", "year", F.month("obs_date").alias("month")).agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    normals = months.groupBy("station_id", "element", "month").agg((F.sum("total") / F.sum("n")).alias("normal"))
    departed = months.join(normals, ["station_id", "element", "month"])
    return departed.groupBy("station_id", "element", "year").agg((F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("anomaly"))


def gridded_anomalies(anomalies: DataFrame, stations: DataFrame, cell_degrees: int = CELL_DEGREES) -> DataFrame:
    """Yearly anomaly of each element over grid cells, so that dense regions don't outweigh others."""

    def edge(degrees: str) -> Column:
        return F.floor(F.col(degrees) / cell_degrees) * cell_degrees

    cells = anomalies.join(located(stations), "station_id").groupBy("element", "year", edge("latitude").alias("south"), edge("longitude").alias("west")).agg(
        F.avg("anomaly").alias("anomaly"), F.count("*").alias("stations"),
    )
    weight = F.cos(F.radians(F.col("south") + cell_degrees / 2))
    return cells.groupBy("element", "year").agg(
        F.round(F.sum(F.col("anomaly") * weight) / F.sum(weight), 6).alias("anomaly"), F.count("*").alias("n_cells"), F.sum("stations").alias("n_stations"),
    )


def regional_climate(obs: DataFrame, stations: DataFrame, band_metres: int = BAND_METRES) -> DataFrame:
    """Mean TMIN and TMAX per region, band of elevation and year; what isn't known about a station is a group of its own."""
    band = (F.floor(F.col("elevation") / band_metres) * band_metres).cast("int").alias("elevation_from")
    yearly = summarize(obs, ["station_id", "year"])
    groups = yearly.join(stations.select("station_id", "region", band), "station_id", "left").groupBy("region", "elevation_from", "year")
    sums = groups.agg(F.count("*").alias("n_stations"), *(F.sum(c).alias(c) for c in SUMMARY_COLUMNS))
    return with_means(sums).select("region", "elevation_from", "year", "n_stations", "tmin_count", "mean_tmin", "tmax_count", "mean_tmax")


def neighbour_check_of(obs: DataFrame, stations: DataFrame, distance_km: float = NEIGHBOUR_KM) -> DataFrame:
    """``neighbour_check`` of TMAX readings against all stations within a distance."""
    return neighbour_check(nearby_departures(daily_values(obs), stations, distance_km))

