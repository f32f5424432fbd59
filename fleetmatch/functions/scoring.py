"""Scoring column expressions for one scoring profile.

Each function maps input columns to a native Spark expression. The order of
arithmetic follows the rules literally (``d/Z*P`` is not simplified and the
weights are applied one after the other), because truncation and rounding to
two decimals see the last bits of the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmatch import profile as P
from fleetmatch.profile import ScoringProfile


def is_available(status: Column, rule: str) -> Column:
    """Availability flag under one of the three rules; never NULL. No trimming."""
    low = F.lower(status)
    if rule == P.AVAILABLE_EXACT:
        flag = status == F.lit("available")
    elif rule == P.AVAILABLE_RELAXED:
        flag = status.isNull() | (status == F.lit("")) | (low == F.lit("available"))
    elif rule == P.AVAILABLE_SERVICE:
        flag = status.isNull() | (low == F.lit("available"))
    else:
        raise ValueError(f"unknown availability rule {rule!r}")
    return F.coalesce(flag, F.lit(False))


def truncate2(x: Column) -> Column:
    """x*100 truncated toward zero, over 100. NULL stays NULL.

    The cast to long truncates toward zero and names ``x`` once, so the expression
    stays small when the optimizer inlines it into a join condition.
    """
    return (x * F.lit(100.0)).try_cast("long") / F.lit(100.0)


def round_half_up2(x: Column) -> Column:
    """floor(x*100 + 0.5)/100. Unlike ``round``, this matches the arithmetic on doubles exactly."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def quantize(x: Column, mode: str) -> Column:
    if mode == P.QUANTIZE_NONE:
        return x
    if mode == P.QUANTIZE_HALF_UP:
        return round_half_up2(x)
    if mode == P.QUANTIZE_TRUNCATE:
        return truncate2(x)
    raise ValueError(f"unknown quantisation {mode!r}")


def scored_distance(d: Column, prof: ScoringProfile) -> Column:
    """The distance that earns points: exact, or truncated to 2 dp first."""
    return truncate2(d) if prof.truncate_distance_first else d


def distance_points(d: Column, prof: ScoringProfile) -> Column:
    pts = F.lit(float(prof.max_distance_points))
    if prof.zero_points_km == 0:
        # Only drivers at the rider's own point can match a radius of 0; they earn all points.
        return F.when(d == F.lit(0.0), pts).otherwise(F.lit(0.0))
    z = F.lit(float(prof.zero_points_km))
    if prof.distance_rule == P.DISTANCE_LINEAR:
        return pts - d / z * pts
    if prof.distance_rule == P.DISTANCE_CLAMPED:
        return F.greatest(F.lit(0.0), pts - F.least(d, z) / z * pts)
    if prof.distance_rule == P.DISTANCE_FRACTION:
        return pts * (F.lit(1.0) - F.least(d, z) / z)
    raise ValueError(f"unknown distance rule {prof.distance_rule!r}")


def vehicle_match(pref: Column, vehicle: Column, rule: str) -> Column:
    """True when the preference earns the vehicle bonus; never NULL."""
    if rule == P.VEHICLE_EQUAL:
        m = F.lower(pref) == F.lower(vehicle)
    elif rule == P.VEHICLE_PREF_AS_EMPTY:
        m = F.lower(F.coalesce(pref, F.lit(""))) == F.lower(vehicle)
    elif rule == P.VEHICLE_NON_EMPTY:
        m = (pref != F.lit("")) & (vehicle != F.lit("")) & (F.lower(pref) == F.lower(vehicle))
    else:
        raise ValueError(f"unknown vehicle rule {rule!r}")
    return F.coalesce(m, F.lit(False))


def vehicle_points(pref: Column, vehicle: Column, prof: ScoringProfile) -> Column:
    return F.when(vehicle_match(pref, vehicle, prof.vehicle_rule), F.lit(float(prof.vehicle_bonus))).otherwise(
        F.lit(0.0)
    )


def vehicle_key(vehicle: Column, prof: ScoringProfile) -> Column:
    """Normalised label under which a driver's vehicle meets a rider's preference.

    Two labels earn the bonus exactly when their keys are equal and not NULL, so
    the key can drive an equi-join. ``pref_as_empty`` reads a NULL preference as ''.
    """
    if prof.vehicle_rule == P.VEHICLE_NON_EMPTY:
        return F.when(vehicle != F.lit(""), F.lower(vehicle))
    return F.lower(vehicle)


def preference_key(pref: Column, prof: ScoringProfile) -> Column:
    if prof.vehicle_rule == P.VEHICLE_NON_EMPTY:
        return F.when(pref != F.lit(""), F.lower(pref))
    if prof.vehicle_rule == P.VEHICLE_PREF_AS_EMPTY:
        return F.lower(F.coalesce(pref, F.lit("")))
    return F.lower(pref)


def missing_rating(rating: Column) -> Column:
    return rating.isNull() | F.isnan(rating)


def clean_rating(rating: Column) -> Column:
    """Rating with NaN read as NULL."""
    return F.when(~F.isnan(rating), rating)


def rating_points(rating: Column, prof: ScoringProfile) -> Column:
    top = F.lit(float(prof.max_rating_points))
    if prof.rating_rule == P.RATING_NULL_SCORE:
        return F.when(~missing_rating(rating), rating / F.lit(5.0) * top)
    if prof.rating_rule == P.RATING_ZERO:
        return F.when(missing_rating(rating), F.lit(0.0)).otherwise(rating / F.lit(5.0) * top)
    if prof.rating_rule == P.RATING_SERVICE:
        r = F.when(missing_rating(rating), F.lit(0.0)).otherwise(rating)
        return F.when(r == 0.0, F.lit(float(prof.zero_rating_points))).otherwise(r / F.lit(5.0) * top)
    raise ValueError(f"unknown rating rule {prof.rating_rule!r}")


def label_weight(label: Column, table: tuple[tuple[str, float], ...], default: float, rule: str) -> Column:
    """Weight of the first entry whose label equals (or is contained in) lower(label); else default."""
    low = F.lower(label)
    expr = None
    for key, weight in table:
        cond = (low == F.lit(key)) if rule == P.LABEL_EQUALS else low.contains(key)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def traffic_weight(zone: Column, prof: ScoringProfile) -> Column:
    return label_weight(zone, prof.traffic_weights, prof.traffic_default, prof.label_rule)


def urgency_weight(urgency: Column, prof: ScoringProfile) -> Column:
    return label_weight(urgency, prof.urgency_weights, prof.urgency_default, prof.label_rule)


def composite_score(dist_pts: Column, veh_pts: Column, rat_pts: Column, t: Column, u: Column) -> Column:
    """(distance + vehicle + rating) * traffic * urgency, evaluated left to right."""
    return (dist_pts + veh_pts + rat_pts) * t * u
