"""Scoring profiles: every setting that decides which drivers are candidates and how they score.

A match score is

    (distance_points + vehicle_points + rating_points) * traffic_weight * urgency_weight

evaluated left to right. The presets below are the rule sets in use:

``radius``     status exactly 'available', 50 km cut-off, exact labels, a missing rating gives a NULL score.
``lenient``    as ``radius`` with substring labels, a NULL preference read as '' and a missing rating worth 0.
``substring``  as ``radius`` with the substring labels of ``lenient``.
``classic``    as ``radius`` with first-hit substring labels and a vehicle bonus only for non-empty labels.
``dashboard``  no cut-off, relaxed availability, first-hit labels, values rounded half up to 2 dp.
``service``    defaults filled first, no cut-off, 100/30/25 points, values truncated to 2 dp.

Profiles are plain frozen dataclasses; their values become literals in the Spark plan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Availability rules.
AVAILABLE_EXACT = "exact"  # status = 'available', case and white space count
AVAILABLE_RELAXED = "relaxed"  # NULL, '' or 'available' ignoring case
AVAILABLE_SERVICE = "service"  # NULL or 'available' ignoring case; '' is not available

# Distance point rules; P is max_distance_points, Z the zero-point distance.
DISTANCE_LINEAR = "linear"  # P - d/Z*P            (only used with a cut-off at Z)
DISTANCE_CLAMPED = "clamped"  # max(0, P - min(d, Z)/Z*P)
DISTANCE_FRACTION = "fraction"  # P * (1 - min(d, Z)/Z)

# Vehicle rules.
VEHICLE_EQUAL = "equal"  # lower(pref) = lower(vehicle); NULL gives 0
VEHICLE_PREF_AS_EMPTY = "pref_as_empty"  # lower(coalesce(pref, '')) = lower(vehicle)
VEHICLE_NON_EMPTY = "non_empty"  # both non-empty and equal ignoring case

# Missing-rating rules.
RATING_NULL_SCORE = "null_score"  # NULL or NaN rating makes the whole score NULL
RATING_ZERO = "zero"  # NULL or NaN rating gives 0 points
RATING_SERVICE = "service"  # NULL or NaN read as 0.0; a 0 rating earns zero_rating_points

# Label matching rules for traffic and urgency weights.
LABEL_EQUALS = "equals"
LABEL_CONTAINS = "contains"

# Quantisation of output distance and score.
QUANTIZE_NONE = "none"
QUANTIZE_HALF_UP = "half_up"  # floor(x*100 + 0.5)/100
QUANTIZE_TRUNCATE = "truncate"  # x*100 truncated toward zero, over 100


@dataclass(frozen=True)
class ScoringProfile:
    name: str
    availability: str = AVAILABLE_EXACT
    max_distance_km: float | None = 50.0
    zero_points_km: float = 50.0
    max_distance_points: float = 50.0
    distance_rule: str = DISTANCE_LINEAR
    truncate_distance_first: bool = False
    vehicle_bonus: float = 30.0
    vehicle_rule: str = VEHICLE_EQUAL
    max_rating_points: float = 20.0
    rating_rule: str = RATING_NULL_SCORE
    zero_rating_points: float = 10.0
    label_rule: str = LABEL_EQUALS
    # Ordered (label, weight) pairs: the first label found wins; else the default.
    traffic_weights: tuple[tuple[str, float], ...] = (("low", 1.0), ("high", 0.75))
    traffic_default: float = 0.9
    urgency_weights: tuple[tuple[str, float], ...] = (("high", 1.3), ("low", 0.8))
    urgency_default: float = 1.0
    quantize: str = QUANTIZE_NONE
    fill_defaults: bool = False
    top_n: int = 3

    def with_top_n(self, n: int) -> "ScoringProfile":
        if n < 1:
            raise ValueError("top_n must be a positive integer")
        return replace(self, top_n=int(n))

    @property
    def has_cutoff(self) -> bool:
        return self.max_distance_km is not None

    @property
    def search_radius_km(self) -> float:
        """Radius for the spatial join: the cut-off, or the distance where distance points reach 0."""
        return float(self.max_distance_km) if self.has_cutoff else float(self.zero_points_km)

    def weights_nonnegative(self) -> bool:
        ws = [w for _, w in self.traffic_weights] + [w for _, w in self.urgency_weights]
        return all(w >= 0 for w in ws + [self.traffic_default, self.urgency_default])


_FIRST_HIT_TRAFFIC = (("low", 1.0), ("medium", 0.9), ("high", 0.75))
_FIRST_HIT_URGENCY = (("high", 1.3), ("medium", 1.0), ("low", 0.8))

RADIUS = ScoringProfile(name="radius")

LENIENT = replace(
    RADIUS,
    name="lenient",
    vehicle_rule=VEHICLE_PREF_AS_EMPTY,
    rating_rule=RATING_ZERO,
    label_rule=LABEL_CONTAINS,
)

SUBSTRING = replace(RADIUS, name="substring", label_rule=LABEL_CONTAINS)

CLASSIC = replace(
    RADIUS,
    name="classic",
    vehicle_rule=VEHICLE_NON_EMPTY,
    label_rule=LABEL_CONTAINS,
    traffic_weights=_FIRST_HIT_TRAFFIC,
    urgency_weights=_FIRST_HIT_URGENCY,
)

DASHBOARD = ScoringProfile(
    name="dashboard",
    availability=AVAILABLE_RELAXED,
    max_distance_km=None,
    distance_rule=DISTANCE_CLAMPED,
    vehicle_rule=VEHICLE_NON_EMPTY,
    rating_rule=RATING_ZERO,
    label_rule=LABEL_CONTAINS,
    traffic_weights=_FIRST_HIT_TRAFFIC,
    urgency_weights=_FIRST_HIT_URGENCY,
    quantize=QUANTIZE_HALF_UP,
)

SERVICE = replace(
    DASHBOARD,
    name="service",
    availability=AVAILABLE_SERVICE,
    max_distance_points=100.0,
    truncate_distance_first=True,
    max_rating_points=25.0,
    rating_rule=RATING_SERVICE,
    quantize=QUANTIZE_TRUNCATE,
    fill_defaults=True,
)

PRESETS = {p.name: p for p in (RADIUS, LENIENT, SUBSTRING, CLASSIC, DASHBOARD, SERVICE)}

# Fallback weights of an operator-edited profile whose weight struct or field is NULL.
TRAFFIC_FALLBACK = {"low": 1.0, "medium": 0.9, "high": 0.75}
URGENCY_FALLBACK = {"high": 1.3, "medium": 1.0, "low": 0.8}


def custom_profile(
    name: str,
    max_distance_km: float | None,
    top_n: int,
    vehicle_match_bonus: float,
    max_rating_bonus: float,
    traffic: dict | None,
    urgency: dict | None,
) -> ScoringProfile:
    """Profile from operator settings, on the dashboard's candidate and label rules.

    Distance points are ``50 * (1 - min(d, R)/R)`` with R the radius, or 50 km without one.
    A label that matches none of low, medium and high takes the medium weight.
    """
    traffic = traffic or {}
    urgency = urgency or {}

    def pick(src: dict, fallback: dict, key: str) -> float:
        v = src.get(key)
        return float(fallback[key]) if v is None else float(v)

    t = {k: pick(traffic, TRAFFIC_FALLBACK, k) for k in ("low", "medium", "high")}
    u = {k: pick(urgency, URGENCY_FALLBACK, k) for k in ("high", "medium", "low")}
    radius = None if max_distance_km is None else float(max_distance_km)
    return ScoringProfile(
        name=name,
        availability=AVAILABLE_RELAXED,
        max_distance_km=radius,
        zero_points_km=radius if radius is not None else 50.0,
        max_distance_points=50.0,
        distance_rule=DISTANCE_FRACTION,
        vehicle_bonus=float(vehicle_match_bonus),
        vehicle_rule=VEHICLE_NON_EMPTY,
        max_rating_points=float(max_rating_bonus),
        rating_rule=RATING_ZERO,
        label_rule=LABEL_CONTAINS,
        traffic_weights=(("low", t["low"]), ("medium", t["medium"]), ("high", t["high"])),
        traffic_default=t["medium"],
        urgency_weights=(("high", u["high"]), ("medium", u["medium"]), ("low", u["low"])),
        urgency_default=u["medium"],
        quantize=QUANTIZE_NONE,
        top_n=int(top_n),
    )
