"""Spatial range join without a cross join.

``within_distance(points, areas, radius_km)`` returns every pair of a row of
``points`` and a row of ``areas`` whose haversine distance is at most
``radius_km``. It is an equi-join on a grid cell followed by the exact distance
as a residual filter:

* The sphere is cut into latitude rows of height ``c`` degrees (``c`` at most
  the angular radius, and 180/c an integer). Row ``i`` is cut into ``n_i``
  longitude cells, fewer towards the poles so that cells stay roughly square.
* Each ``points`` row falls in exactly one cell.
* Each ``areas`` row is copied to every cell touched by the bounding box of
  its search circle: latitude +- a, longitude +- asin(sin a / cos lat), with
  longitude cells wrapped at the antimeridian and whole rows taken when the
  circle holds a pole. The box contains the circle, so no pair is lost, and
  each pair meets in exactly one cell, so none is repeated.

Skew: a dense city puts many rows of both sides into one cell, and the join
work of that cell is the product of the two counts. Cells whose work exceeds
``pairs_per_task`` are split on both sides, like a chessboard: ``points`` go to
``p`` rows of buckets and ``areas`` to ``a`` columns by a hash, and each row is
copied along its own line. ``p`` and ``a`` follow the two counts, so the larger
side is cut more and copied less, and no bucket holds all rows of a large side.
The split table comes from two cell histograms in the same plan; nothing is
collected to the driver. It has a few rows for each partition at most, so it is
broadcast, and each side is shuffled once.

Circles of different sizes: where each ``areas`` row has a radius of its own, there
are several grids, or layers, each with cells half as wide as the one before. A
circle goes to the layer that suits its size, where it touches few cells, and a
point to its cell in every layer.

Ranking: with ``whole``, all pairs of a ``points`` row meet in one bucket, so that
they can be ranked where they were found, without shuffling the pairs. Cells are
then split by their points alone. The number of partitions follows the number of
pairs, so that each task can sort its own in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmatch.functions.geo import EARTH_RADIUS_KM, haversine_km

# Margin, in degrees, added to every bounding box so floating-point error never drops a pair.
BOX_MARGIN_DEG = 1e-6
# Cell keys: row index times this constant plus the column index.
_ROW_STRIDE = 1 << 24
# Smallest budget of pair evaluations in one join task before a cell is split; the budget
# grows with the total work so that the number of split buckets stays near 4 per partition.
DEFAULT_PAIRS_PER_TASK = 500_000
BUCKETS_PER_PARTITION = 4
PAIRS_PER_TASK_CONF = "fleetmatch.join.pairsPerTask"
# Pair evaluations in one partition, and most partitions, where the pairs of each point are kept together.
PAIRS_PER_PARTITION = 1_500_000
MAX_PARTITIONS = 20_000
# Smallest cell height in degrees (about 100 m), which a search radius near 0 would undercut.
LEAST_CELL_DEG = 0.001
# Grid cells per search radius: smaller cells copy each circle to more cells but test fewer far pairs.
CELLS_PER_RADIUS = 1
# Layers for circles of different sizes; the last one also takes all smaller circles.
LAYERS = 5
# Cell keys of different layers are this far apart.
_LAYER_STRIDE = 1 << 48


class Grid:
    """Latitude rows of equal height, each cut into longitude cells."""

    def __init__(self, radius_km: float, cell_deg: float | None = None):
        if radius_km < 0:
            raise ValueError("radius must be non-negative")
        self.radius_km = float(radius_km)
        self.angle = self.radius_km / EARTH_RADIUS_KM  # radians
        self.angle_deg = math.degrees(self.angle)
        if cell_deg is None:
            cell_deg = max(self.angle_deg / CELLS_PER_RADIUS, 0.01)
        self.rows = max(1, math.ceil(180.0 / min(max(float(cell_deg), LEAST_CELL_DEG), 180.0)))
        self.cell_deg = 180.0 / self.rows
        self.equator_cells = 2 * self.rows

    # -- expressions on a latitude-row index ---------------------------------------
    def cells_in_row(self, i: Column) -> Column:
        lo = F.lit(-90.0) + i * F.lit(self.cell_deg)
        hi = lo + F.lit(self.cell_deg)
        far = F.greatest(F.abs(lo), F.abs(hi))
        return F.greatest(F.lit(1), F.floor(F.lit(float(self.equator_cells)) * F.cos(F.radians(far))).cast("int"))

    def row_of(self, lat: Column) -> Column:
        i = F.floor((lat + F.lit(90.0)) / F.lit(self.cell_deg)).cast("int")
        return F.least(F.greatest(i, F.lit(0)), F.lit(self.rows - 1))

    def col_of(self, lon: Column, n: Column) -> Column:
        j = F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / n)).cast("int")
        return F.pmod(j, n)

    @staticmethod
    def key(i: Column, j: Column) -> Column:
        return i.cast("long") * F.lit(_ROW_STRIDE) + j.cast("long")

    # -- one cell per point ----------------------------------------------------------
    def point_cell(self, lat: Column, lon: Column) -> Column:
        i = self.row_of(lat)
        return self.key(i, self.col_of(lon, self.cells_in_row(i)))

    # -- every cell touched by a circle ------------------------------------------------
    def circle_cells(
        self, df: DataFrame, lat: str, lon: str, out: str = "_cell", radius_col: str | None = None
    ) -> DataFrame:
        """Copies each row to every cell its circle touches; ``radius_col`` gives a per-row radius in km
        (at most the grid's radius), else the grid's radius is used."""
        la, lo = F.col(lat), F.col(lon)
        if radius_col is None:
            angle = F.lit(self.angle)
        else:
            angle = F.least(F.greatest(F.col(radius_col), F.lit(0.0)), F.lit(self.radius_km)) / F.lit(EARTH_RADIUS_KM)
        a_deg = F.degrees(angle) + F.lit(BOX_MARGIN_DEG)
        sin_a = F.sin(F.least(angle, F.lit(math.pi / 2)))
        row_lo = self.row_of(F.greatest(la - a_deg, F.lit(-90.0)))
        row_hi = self.row_of(F.least(la + a_deg, F.lit(90.0)))
        cos_lat = F.cos(F.radians(la))
        polar = (la + a_deg >= F.lit(90.0)) | (la - a_deg <= F.lit(-90.0)) | (cos_lat <= sin_a)
        dlon = F.degrees(F.asin(sin_a / cos_lat)) + F.lit(BOX_MARGIN_DEG)
        rows = df.withColumn("_row", F.explode(F.sequence(row_lo, row_hi)))
        n = self.cells_in_row(F.col("_row"))
        width = F.lit(360.0) / n
        j_lo = F.floor((lo - dlon + F.lit(180.0)) / width).cast("int")
        j_hi = F.floor((lo + dlon + F.lit(180.0)) / width).cast("int")
        whole_row = F.coalesce(polar, F.lit(True)) | (j_hi - j_lo + F.lit(1) >= n)
        cols = F.when(whole_row, F.sequence(F.lit(0), n - F.lit(1))).otherwise(
            F.transform(F.sequence(j_lo, j_hi), lambda j: F.pmod(j, n))
        )
        return (
            rows.withColumn("_col", F.explode(cols))
            .withColumn(out, self.key(F.col("_row"), F.col("_col")))
            .drop("_row", "_col")
        )


def _pairs_per_task(df: DataFrame, override: int | None) -> int:
    if override is not None:
        return int(override)
    conf = df.sparkSession.conf.get(PAIRS_PER_TASK_CONF, None)
    return int(conf) if conf else DEFAULT_PAIRS_PER_TASK


def _join_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))))


class SpatialJoin:
    """Grid range join of ``points`` against ``areas`` (see module notes).

    ``points`` and ``areas`` expose the two sides with their cell and bucket.
    The points side is partitioned by them into a fixed number of partitions,
    which keeps adaptive execution from merging a small but pair-heavy input
    into one task.
    """

    def __init__(
        self,
        points: DataFrame,
        areas: DataFrame,
        radius_km: float,
        point_lat: str,
        point_lon: str,
        area_lat: str,
        area_lon: str,
        salt_by: list[str] | None = None,
        pairs_per_task: int | None = None,
        cell_deg: float | None = None,
        keys: list[str] | None = None,
        area_radius: str | None = None,
        whole: bool = False,
    ):
        self.radius_km = float(radius_km)
        self.area_radius = area_radius
        self.keys = list(keys or [])
        cell_keys = self.keys + ["_cell"]
        self.cols = (point_lat, point_lon, area_lat, area_lon)
        budget = _pairs_per_task(points, pairs_per_task)
        point_cols = points.columns
        # The circles of each layer, from the largest to the smallest.
        limits = [self.radius_km / 2**k for k in range(LAYERS if area_radius else 1)]
        grids = [Grid(limit, cell_deg) for limit in limits]
        homes = [g.point_cell(F.col(point_lat), F.col(point_lon)) + F.lit(k * _LAYER_STRIDE) for k, g in enumerate(grids)]
        p = points.withColumn("_cell", F.explode(F.array(*homes)) if area_radius else homes[0])
        a = None
        for k, grid in enumerate(grids):
            layer = areas
            if k > 0:
                layer = layer.where(F.col(area_radius) <= F.lit(limits[k]))
            if k + 1 < len(grids):
                layer = layer.where(F.col(area_radius) > F.lit(limits[k + 1]))
            layer = grid.circle_cells(layer, area_lat, area_lon, radius_col=area_radius)
            layer = layer.withColumn("_cell", F.col("_cell") + F.lit(k * _LAYER_STRIDE))
            a = layer if a is None else a.unionByName(layer)

        # Cells whose pair work exceeds the budget, with the number of buckets to split them into.
        p_hist = p.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("_np"))
        a_hist = a.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("_na"))
        work = F.col("_np") * F.col("_na")
        cells = p_hist.join(a_hist, cell_keys).withColumn("_work", work)
        partitions = _join_partitions(points)
        if whole:
            pairs = cells.agg(F.sum("_work")).first()[0] or 0
            partitions = max(partitions, min(MAX_PARTITIONS, math.ceil(pairs / PAIRS_PER_PARTITION)))
            total = F.lit(pairs)
        else:
            total = cells.select(F.sum("_work")).scalar()
        share = total / F.lit(float(BUCKETS_PER_PARTITION * partitions))
        limit = F.greatest(F.lit(float(budget)), F.coalesce(share, F.lit(float(budget))))
        need = F.ceil(F.col("_work") / limit)
        across = F.least("_na", need, F.greatest(F.lit(1), F.round(F.sqrt(need * F.col("_na") / F.col("_np")))))
        across = F.lit(1) if whole else across
        hot = cells.where(F.col("_work") > limit).withColumn("_across", across.cast("int"))
        hot = hot.withColumn("_down", F.least("_np", F.ceil(need / F.col("_across"))).cast("int"))
        hot = F.broadcast(hot.select(*cell_keys, "_down", "_across"))

        def dealt(side: DataFrame, own: str, copies: str, hashed: list[str], salt) -> DataFrame:
            """Gives each row a line of its own side and a copy for each line of the other side."""
            line = F.when(F.col(own) > 1, F.pmod(F.xxhash64(*hashed), F.col(own)).cast("int")).otherwise(0)
            side = side.join(hot, cell_keys, "left").withColumn("_line", line)
            side = side.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.coalesce(copies, F.lit(1)) - 1)))
            return side.withColumn("_salt", salt).drop("_line", "_copy", "_down", "_across")

        width = F.coalesce("_across", F.lit(1))
        p = dealt(p, "_down", "_across", salt_by or point_cols, F.col("_line") * width + F.col("_copy"))
        self.partitions = partitions
        self.points = p.repartition(partitions, *cell_keys, "_salt")
        self.bucket = [*cell_keys, "_salt"]
        self.areas = dealt(a, "_across", "_down", areas.columns, F.col("_copy") * width + F.col("_line"))

    def pairs(self, distance_col: str = "distance_km", reach: Column | None = None) -> DataFrame:
        """The pairs with their distance; ``reach`` narrows the radius pair by pair, from columns of both sides."""
        return self.placed_pairs(distance_col, reach).drop("_cell", "_salt")

    def placed_pairs(self, distance_col: str = "distance_km", reach: Column | None = None) -> DataFrame:
        """``pairs`` with the columns named by ``bucket``, by which they are partitioned."""
        point_lat, point_lon, area_lat, area_lon = self.cols
        d = haversine_km(F.col(point_lat), F.col(point_lon), F.col(area_lat), F.col(area_lon))
        if reach is None:
            reach = F.lit(self.radius_km) if self.area_radius is None else F.least(F.lit(self.radius_km), self.area_radius)
        # Cheaper than the distance, and never more than it.
        apart = F.abs(F.col(point_lat) - F.col(area_lat)) - F.lit(BOX_MARGIN_DEG)
        # Spark expects far fewer circles than there are, since it doesn't count copies, and would broadcast them.
        return (
            self.points.join(self.areas.hint("merge"), self.bucket)
            .where(apart * F.lit(math.radians(EARTH_RADIUS_KM)) <= reach)
            .withColumn(distance_col, d)
            .where(F.col(distance_col) <= reach)
        )


def within_distance(
    points: DataFrame,
    areas: DataFrame,
    radius_km: float,
    point_lat: str,
    point_lon: str,
    area_lat: str,
    area_lon: str,
    distance_col: str = "distance_km",
    salt_by: list[str] | None = None,
    pairs_per_task: int | None = None,
    cell_deg: float | None = None,
) -> DataFrame:
    """All (points row, areas row) pairs at most ``radius_km`` apart, with their distance.

    Both sides must already hold valid coordinates. Column names of the two sides
    must not clash. ``salt_by`` names the ``points`` columns hashed to spread a hot
    cell over several tasks (all columns by default).
    """
    sj = SpatialJoin(
        points, areas, radius_km, point_lat, point_lon, area_lat, area_lon,
        salt_by=salt_by, pairs_per_task=pairs_per_task, cell_deg=cell_deg,
    )
    return sj.pairs(distance_col)
