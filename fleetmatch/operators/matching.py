"""Candidate generation, scoring and top-N ranking for one scoring profile.

Plan shape for ``match(drivers, riders, profile)``:

1. Conform both sides (valid points, non-NULL ids, exact repeats once) and
   compute the one-sided terms before any join: traffic weight, rating points
   and vehicle key per driver; urgency weight and preference key per rider.
2. Near candidates: the grid range join of ``spatial.within_distance``.
3. Far candidates, only for profiles without a cut-off. Beyond the zero-point
   radius distance points are 0, so a pair's score depends only on the driver
   and on the rider's class (preference key, urgency weight). Per class the
   best ``top_n`` drivers by that floor score are the only far drivers that can
   reach a rider's top ``top_n``: any other far driver is beaten by ``top_n``
   listed drivers, whose true scores are at least their floor scores (weights
   are non-negative and quantisation is monotone). The class lists are built
   from two windowed top-N's over the fleet and joined to riders by class.
4. Score every candidate, then ``row_number`` per rider with the rank filter
   next to it, which Spark plans as a partial ``WindowGroupLimit`` before the
   shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch import profile as P
from fleetmatch.functions import scoring as S
from fleetmatch.functions.geo import haversine_km
from fleetmatch.operators.prepare import match_ready_drivers, match_ready_riders
from fleetmatch.operators.spatial import Grid, SpatialJoin
from fleetmatch.session import materialize, stored

# Narrow columns carried through the pair join; descriptive columns are joined back after the cut.
RIDER_KEYS = ["rider_id", "_rkey"]
DRIVER_KEYS = ["driver_id", "_dkey"]
RIDER_SIDE = RIDER_KEYS + ["rider_lat", "rider_lon", "urgency_weight", "_pkey"]
DRIVER_SIDE = DRIVER_KEYS + ["driver_lat", "driver_lon", "traffic_weight", "rating_points", "_vkey"]
DRIVER_DETAILS = ["name", "driver_location", "vehicle_type", "rating", "status", "traffic_zone"]
RIDER_DETAILS = ["rider_location", "preferred_vehicle", "urgency"]
# Largest class list broadcast to the join with riders; beyond it a salted shuffle join is used.
MAX_BROADCAST_LIST_ROWS = 100_000


def ready_drivers(drivers: DataFrame, prof: P.ScoringProfile, group: list[str] | None = None) -> DataFrame:
    """Available, matchable drivers (exact repeats once) with the driver-only scoring terms.

    ``_dkey`` hashes the whole row as uploaded; with ``driver_id`` it identifies a row, so
    pairs can carry two numbers instead of every descriptive column.
    """
    group = list(group or [])
    d = match_ready_drivers(drivers, availability=prof.availability, defaults=prof.fill_defaults, keep=group)
    d = d.withColumnRenamed("location", "driver_location").withColumnRenamed("lat", "driver_lat")
    d = d.withColumnRenamed("lon", "driver_lon")
    return d.select(
        *group,
        "driver_id",
        F.col("row_id").alias("_dkey"),
        *DRIVER_DETAILS,
        "driver_lat",
        "driver_lon",
        S.traffic_weight(F.col("traffic_zone"), prof).alias("traffic_weight"),
        S.rating_points(F.col("rating"), prof).alias("rating_points"),
        S.vehicle_key(F.col("vehicle_type"), prof).alias("_vkey"),
    )


def ready_riders(riders: DataFrame, prof: P.ScoringProfile, group: list[str] | None = None) -> DataFrame:
    """Matchable riders with the rider-only scoring terms; exact repeats are still present."""
    group = list(group or [])
    r = match_ready_riders(riders, defaults=prof.fill_defaults, distinct=False, keep=group)
    r = r.withColumnRenamed("location", "rider_location")
    return r.select(
        *group,
        "rider_id",
        F.col("row_id").alias("_rkey"),
        *RIDER_DETAILS,
        "rider_lat",
        "rider_lon",
        S.urgency_weight(F.col("urgency"), prof).alias("urgency_weight"),
        S.preference_key(F.col("preferred_vehicle"), prof).alias("_pkey"),
    )


def _vehicle_hit(pkey: Column, vkey: Column) -> Column:
    return F.coalesce(pkey == vkey, F.lit(False))


def score_pairs(pairs: DataFrame, prof: P.ScoringProfile) -> DataFrame:
    """Adds the point components, the raw score and the output/ranking values.

    ``distance_out`` and ``score_out`` are the values reported and ranked on:
    unrounded, rounded half up or truncated depending on the profile.
    """
    d = S.scored_distance(F.col("distance_km"), prof)
    vp = F.when(_vehicle_hit(F.col("_pkey"), F.col("_vkey")), F.lit(float(prof.vehicle_bonus))).otherwise(F.lit(0.0))
    out = pairs.withColumn("distance_points", S.distance_points(d, prof)).withColumn("vehicle_points", vp)
    raw = S.composite_score(
        F.col("distance_points"),
        F.col("vehicle_points"),
        F.col("rating_points"),
        F.col("traffic_weight"),
        F.col("urgency_weight"),
    )
    out = out.withColumn("raw_score", raw)
    out = out.withColumn("distance_out", S.quantize(F.col("distance_km"), prof.quantize))
    return out.withColumn("score_out", S.quantize(F.col("raw_score"), prof.quantize))


def _floor_score(vehicle_points: Column, prof: P.ScoringProfile) -> Column:
    raw = S.composite_score(
        F.lit(0.0), vehicle_points, F.col("rating_points"), F.col("traffic_weight"), F.col("urgency_weight")
    )
    return S.quantize(raw, prof.quantize)


def _top_per(df: DataFrame, keys: list[str], score: str, n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc_nulls_last(), F.col("driver_id").asc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r", score)


def _salt_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))))


def far_candidates(
    riders: DataFrame, drivers: DataFrame, prof: P.ScoringProfile, group: list[str] | None = None
) -> DataFrame:
    """Pairs beyond the zero-point radius that can still reach a rider's top N (see module notes).

    ``riders`` and ``drivers`` hold the narrow columns, riders free of repeats.
    """
    if not prof.weights_nonnegative():
        raise ValueError("matching without a cut-off needs non-negative traffic and urgency weights")
    group = list(group or [])
    n = prof.top_n
    radius = prof.search_radius_km
    u_values = sorted({float(w) for _, w in prof.urgency_weights} | {float(prof.urgency_default)})
    fleet = drivers.drop("urgency_weight").withColumn(
        "urgency_weight", F.explode(F.array(*[F.lit(u) for u in u_values]))
    )
    # Drivers with a vehicle label: best N per (label, urgency weight) with the vehicle bonus.
    by_label = _top_per(
        fleet.where(F.col("_vkey").isNotNull()).withColumn("_f", _floor_score(F.lit(float(prof.vehicle_bonus)), prof)),
        group + ["_vkey", "urgency_weight"],
        "_f",
        n,
    )
    # Any driver: best N per urgency weight without the bonus.
    plain, kept = _floor_score(F.lit(0.0), prof), n
    if prof.vehicle_bonus < 0:
        # A rider's preferred label may fall behind all others. At most N drivers of each label in a list of 2N leave
        # N of other labels, whichever label that is.
        fleet, kept = _top_per(fleet.withColumn("_f", plain), group + ["_vkey", "urgency_weight"], "_f", n), 2 * n
    overall = _top_per(fleet.withColumn("_f", plain), group + ["urgency_weight"], "_f", kept)

    salts = _salt_count(riders)
    r = riders.withColumn("_salt", F.pmod(F.xxhash64("rider_id", "_rkey"), F.lit(salts)))
    # A rider class may hold a third of all riders: the short lists are copied to every salt bucket.
    labelled = by_label.withColumn("_pkey", F.col("_vkey")).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    hits = r.join(labelled.drop("_vkey"), group + ["_pkey", "urgency_weight", "_salt"]).withColumn(
        "_vkey", F.col("_pkey")
    )

    # ``overall`` holds at most ``kept`` rows per urgency weight, so its size is bounded by the profile.
    if not group and kept * len(u_values) <= MAX_BROADCAST_LIST_ROWS:
        rest = r.join(F.broadcast(overall), "urgency_weight")
    else:
        spread = overall.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        rest = r.join(spread, group + ["urgency_weight", "_salt"])
    # A driver whose label equals the rider's preference is covered by the labelled list.
    rest = rest.where(~_vehicle_hit(F.col("_pkey"), F.col("_vkey")))

    rider_cols = [c for c in riders.columns if c != "_salt"]
    cols = rider_cols + [c for c in group + DRIVER_SIDE if c not in rider_cols]
    far = hits.select(*cols).unionByName(rest.select(*cols))
    d = haversine_km(F.col("rider_lat"), F.col("rider_lon"), F.col("driver_lat"), F.col("driver_lon"))
    return far.withColumn("distance_km", d).where(F.col("distance_km") > F.lit(radius))


# Probe cells are this many times finer than the search radius.
PROBE_CELL_FRACTION = 8
# Probe drivers per fine cell, as a multiple of top_n.
PROBE_PER_CELL = 2


class Matcher:
    """Candidate pairs, scores and rankings of one profile over one fleet and one rider table.

    Dense cities make the pairs within the radius quadratic, and ranking them
    means sorting every pair. Before the range join each rider gets a score
    floor: the N-th best score over a few probe pairs (the best static drivers
    of its fine home cell). The probes are true candidates, so every pair in
    the rider's true top N scores at least that floor, and pairs below it are
    dropped right after scoring, before any shuffle or sort.

    With ``overall``, only the best N pairs of all riders together are wanted.
    The rider with the highest floor has N pairs that reach it, so it is the
    floor of every rider.
    """

    def __init__(
        self,
        drivers: DataFrame,
        riders: DataFrame,
        prof: P.ScoringProfile,
        prune: bool = True,
        group: list[str] | None = None,
        fleet: DataFrame | None = None,
        overall: bool = False,
    ):
        self.prof = prof
        self.group = list(group or [])
        # The prepared sides feed the range join, the cell histograms, the probes, the far
        # lists and the final lookups; a reliable checkpoint computes each of them once.
        self.drivers = materialize(ready_drivers(drivers, prof, self.group)) if fleet is None else fleet
        self.riders = ready_riders(riders, prof, self.group)
        self.driver_side = self.drivers.select(*self.group, *DRIVER_SIDE)
        narrow = self.riders.select(*self.group, *RIDER_SIDE).dropDuplicates()
        self.prune = prune
        if prune:
            narrow = narrow.join(self._score_floor(narrow), self.group + ["rider_id"], "left")
        self.narrow = materialize(narrow)
        if overall:
            highest = self.narrow.agg(F.max("_floor")).first()[0]
            self.narrow = self.narrow.withColumn("_floor", F.lit(highest).cast("double"))
        self.radius = prof.search_radius_km
        if prune and prof.weights_nonnegative():
            self.pairs = self._reach_pairs()
        else:
            self.pairs = self._full_pairs(self.narrow, self.driver_side)

    def _full_pairs(self, riders: DataFrame, drivers: DataFrame) -> DataFrame:
        """All pairs within the search radius (drivers copied to the cells of their circles)."""
        return SpatialJoin(
            riders, drivers, self.radius, "rider_lat", "rider_lon", "driver_lat", "driver_lon",
            salt_by=RIDER_KEYS, keys=self.group,
        ).pairs()

    def _rating_cap(self) -> float:
        prof = self.prof
        cap = float(prof.max_rating_points)
        if prof.rating_rule == P.RATING_SERVICE:
            cap = max(cap, float(prof.zero_rating_points))
        return cap

    def _reach(self, t_weight: Column, vehicle_points: Column, rating_points: Column) -> Column:
        """The farthest distance at which a driver with these terms can still reach the rider's score
        floor; the full radius when the floor is unknown.

        With floor f, urgency weight U, traffic weight T, vehicle points V and rating points R, a
        pair needs distance points of at least x = f/(T U) - V - R. Distance points fall with
        distance, so that bounds the distance. The floor is lowered by 0.01 for rounding, and
        truncated distances get 0.01 km of slack.
        """
        prof = self.prof
        pts, z = float(prof.max_distance_points), float(prof.zero_points_km)
        if pts <= 0:
            return F.lit(self.radius)
        weight = t_weight * F.col("urgency_weight")
        x = (F.col("_floor") - F.lit(0.01)) / weight - vehicle_points - rating_points
        slack = 0.01 if prof.truncate_distance_first else 0.0
        reach = F.when(x <= F.lit(0.0), F.lit(self.radius)).otherwise(
            F.lit(z) * (F.lit(pts) - x) / F.lit(pts) + F.lit(slack + 1e-6)
        )
        known = F.col("_floor").isNotNull() & (weight > F.lit(0.0))
        return F.when(known, F.least(F.lit(self.radius), reach)).otherwise(F.lit(self.radius))

    def _reach_pairs(self) -> DataFrame:
        """Pairs that can reach their rider's floor.

        Each rider is searched once, as far as the best driver possible could stand: the one with the
        highest traffic weight, the rider's vehicle and the most rating points up to the cap. Of the
        drivers found there, each has to be within the distance that its own terms allow. Drivers with
        rating points above the cap (ratings above 5) are searched at the full radius.
        """
        prof, rp = self.prof, F.col("rating_points")
        normal = self.driver_side.where(rp.isNull() | (rp <= F.lit(self._rating_cap())))
        strong = self.driver_side.where(rp > F.lit(self._rating_cap()))
        bonus = F.lit(float(prof.vehicle_bonus))
        most = F.when(F.col("_pkey").isNotNull(), F.greatest(F.lit(0.0), bonus)).otherwise(F.lit(0.0))
        best = F.lit(float(max([w for _, w in prof.traffic_weights] + [prof.traffic_default])))
        farthest = self._reach(best, most, F.lit(self._rating_cap()))
        # Below 0, not even such a driver at the rider's own place would do.
        near = SpatialJoin(
            normal, self.narrow.withColumn("_reach", farthest).where(F.col("_reach") >= 0), self.radius,
            "driver_lat", "driver_lon", "rider_lat", "rider_lon",
            salt_by=DRIVER_KEYS, keys=self.group, area_radius="_reach",
        )
        own = F.when(_vehicle_hit(F.col("_pkey"), F.col("_vkey")), bonus).otherwise(F.lit(0.0))
        pairs = near.pairs(reach=self._reach(F.col("traffic_weight"), own, rp)).drop("_reach")
        return pairs.unionByName(self._full_pairs(self.narrow, strong))

    def _score_floor(self, riders: DataFrame) -> DataFrame:
        """Per rider_id, a lower bound of its N-th best score, or no row when unknown."""
        prof, n = self.prof, self.prof.top_n
        radius = prof.search_radius_km
        fine = Grid(radius, cell_deg=Grid(radius).angle_deg / PROBE_CELL_FRACTION)
        static = F.col("rating_points") * F.col("traffic_weight")
        cells = self.driver_side.withColumn("_fcell", fine.point_cell(F.col("driver_lat"), F.col("driver_lon")))
        cells = cells.withColumn("_static", static)
        # Best static drivers of each fine cell, and of each fine cell and vehicle label (these earn
        # the vehicle bonus for riders who prefer that label, which tightens the floor).
        any_vehicle = _top_per(cells, self.group + ["_fcell"], "_static", PROBE_PER_CELL * n)
        by_label = _top_per(
            cells.where(F.col("_vkey").isNotNull()), self.group + ["_fcell", "_vkey"], "_static", PROBE_PER_CELL * n
        )
        # A driver on both lists is one probe, so that it doesn't count twice.
        probes = any_vehicle.withColumn("_all", F.lit(True)).unionByName(by_label.withColumn("_all", F.lit(False)))
        probes = probes.groupBy(*any_vehicle.columns).agg(F.max("_all").alias("_all"))
        r = riders.withColumn("_fcell", fine.point_cell(F.col("rider_lat"), F.col("rider_lon")))
        d = haversine_km(F.col("rider_lat"), F.col("rider_lon"), F.col("driver_lat"), F.col("driver_lon"))
        pairs = r.join(probes, self.group + ["_fcell"]).where(F.col("_all") | _vehicle_hit(F.col("_pkey"), F.col("_vkey")))
        pairs = pairs.withColumn("distance_km", d)
        if prof.has_cutoff:
            pairs = pairs.where(F.col("distance_km") <= F.lit(prof.search_radius_km))
        scored = score_pairs(pairs, prof).where(F.col("score_out").isNotNull())
        nth = rank_within(
            scored.select(*self.group, "rider_id", "driver_id", "score_out"), self.group + ["rider_id"], n
        )
        return nth.where(F.col("rank") == n).select(*self.group, "rider_id", F.col("score_out").alias("_floor"))

    def candidates(self, pruned: bool = False) -> DataFrame:
        """Scored candidate pairs in narrow columns.

        With a cut-off these are exactly the available pairs within it. Without one,
        near pairs are complete and far pairs are the class short lists. With
        ``pruned``, pairs that cannot reach their rider's top N are left out.
        """
        pairs = self.pairs if pruned else self._full_pairs(self.narrow, self.driver_side)
        if self.prune:
            near = score_pairs(pairs, self.prof)
            if pruned:
                near = near.where(F.col("_floor").isNull() | (F.col("score_out") >= F.col("_floor")))
            near = near.drop("_floor")
        else:
            near = score_pairs(pairs, self.prof)
        if self.prof.has_cutoff:
            return near
        riders = self.narrow.drop("_floor")
        far = far_candidates(riders, self.driver_side, self.prof, self.group)
        far = score_pairs(far, self.prof)
        return near.unionByName(far.select(*near.columns))

    def ranked(self, top_n: int | None = None) -> DataFrame:
        n = self.prof.top_n if top_n is None else top_n
        if n > self.prof.top_n:
            raise ValueError("ranking deeper than the profile's top_n needs a Matcher built for that depth")
        keep = self.group + RIDER_SIDE + DRIVER_SIDE + ["distance_km", "distance_out", "raw_score", "score_out"]
        return rank_within(self.candidates(pruned=True).select(*keep), self.group + ["rider_id"], n)

    def with_details(self, pairs: DataFrame, rider_details: bool = False) -> DataFrame:
        """Joins the descriptive driver (and optionally rider) columns back to a small result."""
        dk, rk = self.group + DRIVER_KEYS, self.group + RIDER_KEYS
        out = pairs.join(self.drivers.select(*dk, *DRIVER_DETAILS), dk)
        if rider_details:
            riders = self.riders.select(*rk, *RIDER_DETAILS).dropDuplicates(rk)
            out = out.join(riders, rk)
        return out


def candidates(drivers: DataFrame, riders: DataFrame, prof: P.ScoringProfile, best: int | None = None) -> DataFrame:
    """All scored candidate pairs of ``prof`` (narrow columns).

    With ``best``, pairs that cannot be among the best so many of all riders together are left out.
    """
    if best is not None:
        return Matcher(drivers, riders, prof.with_top_n(best), overall=True).candidates(pruned=True)
    return Matcher(drivers, riders, prof, prune=False).candidates()


def ranked_candidates(drivers: DataFrame, riders: DataFrame, prof: P.ScoringProfile) -> DataFrame:
    """All scored candidate pairs of a profile with a cut-off, ranked per rider_id from best to worst.

    The pairs far outnumber both inputs, so they are ranked where the range join finds them, which is one
    place for each rider row. Only riders with several rows need their pairs brought together.
    """
    if not prof.has_cutoff:
        raise ValueError("ranking all candidates needs a profile with a cut-off")
    m = Matcher(drivers, riders, prof, prune=False)
    rows = m.narrow.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("rider_id")))
    single, several = (rows.where(c).drop("_rows") for c in (F.col("_rows") == 1, F.col("_rows") > 1))
    join = SpatialJoin(
        single, m.driver_side, m.radius, "rider_lat", "rider_lon", "driver_lat", "driver_lon", salt_by=RIDER_KEYS, whole=True
    )
    ranked = rank_within(score_pairs(join.placed_pairs(), prof), [*join.bucket, "rider_id"], None).drop(*join.bucket)
    spread = score_pairs(m._full_pairs(several, m.driver_side), prof)
    return ranked.unionByName(rank_within(spread, ["rider_id"], None))


class DriverSearch:
    """All scored candidate pairs of a profile with a cut-off, found again at each call instead of being stored.

    They far outnumber both inputs. All pairs of a driver row are found in one place, named by ``bucket``. ``area`` is a
    column of the driver's place; rows that share a driver_id get one of their areas.
    """

    def __init__(self, drivers: DataFrame, riders: DataFrame, prof: P.ScoringProfile, area: Column):
        if not prof.has_cutoff:
            raise ValueError("searching by driver needs a profile with a cut-off")
        self.prof = prof
        m = Matcher(drivers, riders, prof, prune=False)
        fleet = m.driver_side.withColumn("area", F.min(area).over(Window.partitionBy("driver_id")))
        self.join = SpatialJoin(
            fleet, m.narrow, m.radius, "driver_lat", "driver_lon", "rider_lat", "rider_lon", salt_by=DRIVER_KEYS, whole=True
        )
        self.bucket = self.join.bucket
        self.fleet, self.riders = stored(self.join.points, "search-drivers"), stored(self.join.areas, "search-riders")

    def areas_of_drivers(self) -> DataFrame:
        return self.fleet.select("area", "driver_id").distinct()

    def pairs(self, about_riders: DataFrame, areas: DataFrame) -> DataFrame:
        """The pairs of the drivers in ``areas``, with the columns that ``about_riders`` has for their rider_id."""
        found = self.fleet.join(areas, "area", "left_semi")
        self.join.points = found.repartition(self.join.partitions, *self.bucket)
        self.join.areas = self.riders.join(about_riders, "rider_id", "left")
        return score_pairs(self.join.placed_pairs(), self.prof).withColumn("match_score", F.col("raw_score"))


def rank_within(df: DataFrame, group: list[str], n: int | None, score: str = "score_out") -> DataFrame:
    """row_number per group by score descending (NULL last), ties by driver_id; keep rank <= n."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc_nulls_last(), F.col("driver_id").asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col("rank") <= F.lit(int(n)))


def match(
    drivers: DataFrame,
    riders: DataFrame,
    prof: P.ScoringProfile,
    top_n: int | None = None,
    rider_details: bool = False,
    group: list[str] | None = None,
    fleet: DataFrame | None = None,
) -> DataFrame:
    """Each rider's best ``top_n`` drivers under ``prof`` (default: the profile's own N).

    Rows sharing a rider_id share one ranking. The result keeps the scoring
    columns and the driver's descriptive columns (and the rider's, if asked).
    ``fleet`` is a stored result of ``ready_drivers`` for the same profile, which spares preparing ``drivers`` again.
    """
    if top_n is not None:
        prof = prof.with_top_n(top_n)
    m = Matcher(drivers, riders, prof, group=group, fleet=fleet)
    return m.with_details(m.ranked(), rider_details)
