"""Patient features on hand-written lines; all ids and amounts are made up for the test."""

import datetime as dt
from decimal import Decimal

from cuspide.plans.models import patient_features
from tests.conftest import write_sources
from tests.test_fact_load import _world


def test_features_come_from_one_pass_over_the_lines(spark, scratch):
    world = _world([
        {"date": dt.date(2024, 1, 1)},
        {"date": dt.date(2024, 1, 1), "requests": [("10", False)]},
        {"date": dt.date(2024, 1, 31), "amount": Decimal("50")},
        {"date": dt.date(2024, 2, 10), "coverage": 901},
        {"date": dt.date(2024, 3, 1), "coverage": None},
    ])
    features = patient_features(spark, write_sources(spark, f"{scratch}/src", world))
    rows = {r["patient_id"]: r.asDict() for r in features.collect()}
    assert rows == {
        1: dict(patient_id=1, visit_days=2, lines=3, spend=240.0, chapters=1, recency_days=10),
        2: dict(patient_id=2, visit_days=1, lines=1, spend=100.0, chapters=1, recency_days=0),
    }
    # Clustering reads the features many times, so they must not join the lines again.
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
