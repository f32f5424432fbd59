"""Candidate jobs and reports on a small fleet whose scores are worked out by hand. All who meet stand at one point."""

import math

import pytest

from fleetmatch.operators import matching
from fleetmatch.plans import inputs, reports, runs
from fleetmatch.profile import CLASSIC, RADIUS
from fleetmatch.sources.tables import DRIVERS, RIDERS, read_drivers, read_riders

HERE, FAR = [10.0, 20.0], [10.0, 21.0]
# (50 + 30 + 20) * 1.0 * 1.3, (50 + 16) * 0.75 * 1.3, (50 + 20) * 1.0 * 0.8 and (50 + 16) * 0.75 * 0.8.
SCORES = {(7, 1): 130.0, (7, 2): 64.35, (7, 3): None, (8, 1): 56.0, (8, 2): 39.6, (8, 3): None}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    drivers = [
        (1, "A", HERE, "SUV", 5.0, "available", "low"),
        (2, "B", HERE, "Sedan", 4.0, "available", "high"),
        (3, "C", HERE, "SUV", None, "available", "medium"),
        (4, "D", HERE, "SUV", 5.0, "busy", "low"),
        (5, "E", FAR, "SUV", 5.0, "available", "low"),
    ]
    riders = [(7, HERE, "SUV", "high"), (8, HERE, "Any", "low"), (9, None, "SUV", "high")]
    folder = str(tmp_path_factory.mktemp("fleet"))
    spark.createDataFrame(drivers, DRIVERS).write.parquet(f"{folder}/drivers.parquet")
    spark.createDataFrame(riders, RIDERS).write.parquet(f"{folder}/riders.parquet")
    return folder


def near(score):
    return None if score is None else pytest.approx(score)


def test_prepared_inputs(spark, fleet):
    drivers = sorted(map(tuple, inputs.prepare_drivers(spark, fleet).collect()))
    assert drivers[0] == (1, "A", 10.0, 20.0, "SUV", 5.0, "available", "low")
    assert [d[5] for d in drivers] == [5.0, 4.0, 0.0, 5.0, 5.0]
    riders = sorted(map(tuple, inputs.prepare_riders(spark, fleet).collect()))
    assert riders == [(7, 10.0, 20.0, "SUV", "high"), (8, 10.0, 20.0, "Any", "low"), (9, None, None, "SUV", "high")]


def test_reports_on_matches(spark, fleet):
    assert tuple(reports.summary_metrics(spark, fleet).first()) == (5, 3, 3.8, 6, {"SUV": 4, "Sedan": 1})
    top = sorted(map(tuple, reports.top_drivers(spark, fleet).collect()))
    assert top == [(1, 1, "A", 5.0, 2), (2, 2, "B", 4.0, 2), (3, 3, "C", None, 2)]
    # Dashboard scores: 130, 93.6 and 65 (a far driver with the right vehicle); 56, 39.6 and 36.
    bands = dict(map(tuple, reports.score_histogram(spark, fleet).collect()))
    assert bands == {"0-20": 0, "20-40": 2, "40-60": 1, "60-80": 1, "80-100": 2}


@pytest.mark.parametrize("rules", [RADIUS, CLASSIC], ids=lambda rules: rules.name)
def test_best_pairs_of_a_crowd(spark, rules):
    """The best pairs overall are found without listing a crowd pair by pair."""
    drivers = [(d, "A", [10.0 + d % 13 / 50, 20.0], ("SUV", "Sedan")[d % 2], 1.0 + d % 41 / 10, "available", "low") for d in range(1, 121)]
    riders = [(r, [10.0 + r % 7 / 30, 20.0], "SUV", ("high", "low")[r % 2]) for r in range(1, 31)]
    drivers, riders = spark.createDataFrame(drivers, DRIVERS), spark.createDataFrame(riders, RIDERS)
    order = lambda p: (-p.raw_score, p.rider_id, p.driver_id)
    everyone = sorted(matching.candidates(drivers, riders, rules).collect(), key=order)
    best = sorted(matching.candidates(drivers, riders, rules, best=4).collect(), key=order)
    assert len(everyone) == 3600
    assert 4 <= len(best) < 100
    assert list(map(order, best[:4])) == list(map(order, everyone[:4]))


def most_shuffled(df):
    """Rows of the largest shuffle in the plan that produced the rows of ``df``."""
    todo, most = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec":
                most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_a_radius_run_lists_all_candidates_once(spark, fleet, monkeypatch):
    listed, own = [], matching.Matcher.candidates

    def counted(self, pruned=False):
        listed.append(pruned)
        return own(self, pruned)

    monkeypatch.setattr(matching.Matcher, "candidates", counted)
    found = runs.radius_job(spark, read_drivers(spark, fleet), read_riders(spark, fleet)).reports
    assert listed.count(False) == 1
    assert tuple(found["match_funnel"].first()) == (5, 4, 3, 12, 6, 6)
    assert found["candidate_avg_score"].first()[0] == pytest.approx((130.0 + 64.35 + 56.0 + 39.6) / 4)
