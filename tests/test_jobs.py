"""The staging and warehouse jobs, the refresh entry point and the CSV export."""

from __future__ import annotations

import os
import shutil

import pytest
from estrella.plans.staging import build_staging
from estrella.plans import warehouse
from estrella.sources.tables import read_tables


def _audit(df):
    return {r.table_name: (r.status, r.row_count) for r in df.collect()}


def _first_part(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-") and os.path.getsize(os.path.join(path, p)))
    return os.path.join(path, parts[0])


def _write_csv(table, path):
    """Write an Arrow table as headed CSV: text always quoted (quotes
    doubled), null as an empty field, timestamps as ``yyyy-MM-dd HH:mm:ss``
    with the fraction when present."""
    import datetime as dt

    def field(v):
        if v is None:
            return ""
        if isinstance(v, str):
            return '"' + v.replace('"', '""') + '"'
        if isinstance(v, dt.datetime):
            return v.isoformat(sep=" ")
        return repr(v) if isinstance(v, float) else str(v)

    cols = table.column_names
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n")
        for row in table.to_pylist():
            fh.write(",".join(field(row[c]) for c in cols) + "\n")


def test_an_empty_driving_table_is_skipped_before_its_lookups_are_asked_for(spark, workdir):
    empty = spark.createDataFrame([], "order_item_id long, order_id long, product_id long, quantity long, unit_price double")
    empty.write.parquet(f"{workdir}/raw/sales_order_item")
    assert set(_audit(build_staging(spark, f"{workdir}/raw", f"{workdir}/staging")).values()) == {("skipped", None)}


def test_dates_come_from_the_first_date_column_that_exists(spark, workdir):
    # Made-up times; the second ends in a line break.
    rows = [(1, "2024-03-02 10:00:00", "x"), (2, "2024-03-05 10:00:00\n", "y")]
    spark.createDataFrame(rows, "order_id long, order_date string, note string").write.parquet(f"{workdir}/sales_order")
    assert [(r.date_key, str(r.date)) for r in warehouse.dim_date(spark, workdir).collect()] == [(1, "2024-03-02")]
    assert "note" in read_tables(spark, workdir)["sales_order"].columns
