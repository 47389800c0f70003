"""A warehouse folder used by one run after another, and forecasts from a known trend.  All rows are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from cuspide.plans.models import forecast_office_billing
from cuspide.sources.warehouse import Warehouse
from tests.conftest import write_sources
from tests.test_fact_load import _world


def test_damaged_manifest_is_not_an_empty_warehouse(spark, scratch):
    os.makedirs(f"{scratch}/_manifest")
    with open(f"{scratch}/_manifest/part-0.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        Warehouse(spark, scratch).fact_batches()


def test_forecast_follows_a_trend_and_ignores_the_month_in_progress(spark, scratch):
    months = [dt.date(2021 + k // 12, k % 12 + 1, 5) for k in range(38)]
    lines = [{"date": m, "amount": Decimal(100 + 10 * k)} for k, m in enumerate(months)]
    world = _world([*lines, {"date": dt.date(2024, 3, 1), "amount": Decimal("1")}])
    got = forecast_office_billing(spark, write_sources(spark, f"{scratch}/trend", world)).orderBy("month").collect()
    assert [(r.month, r.forecast_net) for r in got] == [
        (dt.date(2024, 3, 1), Decimal("480.00")), (dt.date(2024, 4, 1), Decimal("490.00")), (dt.date(2024, 5, 1), Decimal("500.00")),
    ]
    assert forecast_office_billing(spark, write_sources(spark, f"{scratch}/none", {})).count() == 0
