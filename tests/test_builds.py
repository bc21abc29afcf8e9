"""Warehouse builds: stopped and resumed, checked, and removed when they are old."""

import os

import pytest

from geomarts import jobs
from geomarts.sources.store import TableStore
from geomarts.sources.tables import category_taxonomy, record_files


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Fails after each table it has written."""

    def publish(self, *args, **kwargs):
        super().publish(*args, **kwargs)
        raise Stopped


def _rows(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def _folders(root):
    return {os.path.join(folder, name) for folder, names, _ in os.walk(root) for name in names if name.startswith("v0")}


def test_sql_over_the_stored_tables(spark, small_dir):
    query = "SELECT count(*) AS n, count(DISTINCT c.category_name) AS names FROM fct_events f LEFT JOIN dim_category c ON f.category_id = c.category_id"
    totals = jobs.warehouse_sql(spark, small_dir, query).first()
    assert totals.n == jobs.build_fct_events(spark, small_dir).count()
    assert totals.names == jobs.build_dim_category(spark, small_dir).where("category_name is not null").count()
    by_group = {r.category_group: r for r in jobs.warehouse_sql(spark, small_dir).collect()}
    assert sum(r.events for r in by_group.values()) <= totals.n and all(0 < r.located <= r.events >= r.dated for r in by_group.values())
