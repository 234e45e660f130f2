"""The warehouse registered as SQL views."""

from __future__ import annotations

import os

import pytest

from dockflow import jobs
from dockflow.plans.views import REPORTS, VIEWS, register_views
from dockflow.plans.warehouse import Warehouse
from dockflow.session import run_folder
from dockflow.sources.tables import TableSet
from tests.compare import normalized


def test_views_answer_sql(spark, sf001):
    t = TableSet(spark, sf001)
    root = run_folder(spark, "test-views")
    wh = Warehouse.create(spark, f"{root}/wh", t.trips, t.stations, t.weather_hourly)
    assert register_views(spark, wh) == VIEWS
    total = spark.sql("SELECT sum(total_hourly_revenue_loss) AS s FROM view_tableau_temporal").first().s
    card = spark.sql("SELECT total_gross_revenue_loss AS s FROM view_tableau_scorecard").first().s
    assert total == card
    trips = spark.sql("SELECT sum(inbound_volume) AS i, sum(outbound_volume) AS o FROM view_hourly_inventory_delta")
    row = trips.first()
    assert row.i == row.o == spark.sql("SELECT count(*) AS n FROM fact_trips").first().n


def test_star_schema_starts_empty_and_typed(spark):
    wh = Warehouse(spark, f"{run_folder(spark, 'test-schema')}/wh").create_star_schema()
    assert wh.trips().count() == wh.stations().count() == wh.weather().count() == wh.forecasts().count() == 0
    assert [f.dataType.simpleString() for f in wh.forecasts().schema.fields] == [
        "timestamp_ntz", "int", "decimal(8,2)"]
    wh.create_star_schema()
    assert wh.trips().count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_views_equal_the_reports(spark, data_root, dataset):
    tables_dir = os.path.join(data_root, dataset)
    t = TableSet(spark, tables_dir)
    wh = Warehouse.create(spark, f"{run_folder(spark, 'test-views')}/wh", t.trips, t.stations, t.weather_hourly, copy_trips=False)
    register_views(spark, wh)
    for name in REPORTS:
        view, report = spark.table(name), getattr(jobs, name)(spark, tables_dir)
        assert view.columns == report.columns
        assert normalized(view.collect()) == normalized(report.collect()), name
