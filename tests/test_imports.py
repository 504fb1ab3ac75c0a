"""Import of CSV exports: other file names, undeclared columns, bad values."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from estrella.sources.imports import import_csv


def _export(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_import_keeps_rows_values_and_undeclared_columns(spark, workdir):
    # Made-up rows: a line break in quotes, empty text, edge blanks, the word NA and a repeated row.
    row = '2,NA,"B ""b""",007\n'
    _export(f"{workdir}/in", "channel", 'channel_id,code,name,remark\n7,"", A ,"x\ny"\n' + row + row)
    report = import_csv(spark, f"{workdir}/in", f"{workdir}/out")
    assert sorted(map(tuple, report.collect())) == [
        ("channel", "channel_id", 3, 3), ("channel", "code", 3, 3), ("channel", "name", 3, 3), ("channel", "remark", 3, 3)]
    table = spark.read.parquet(f"{workdir}/out/sales_channel")
    assert table.dtypes == [("channel_id", "bigint"), ("code", "string"), ("name", "string"), ("remark", "string")]
    again = (2, "NA", 'B "b"', "007")
    assert [tuple(r) for r in table.collect()] == [(7, "", " A ", "x\ny"), again, again]


def test_a_value_that_does_not_fit_is_an_error_naming_its_column(spark, workdir):
    for value in ("12,50", "many", "9999999999999999999999"):
        folder = f"{workdir}/{len(value)}"
        _export(folder, "store", f'store_id,name,address_id\n1,a,"{value}"\n')
        with pytest.raises(PySparkException, match="store.address_id"):
            import_csv(spark, folder, f"{folder}/out")


def test_schemas_and_file_names_are_parameters(spark, workdir):
    _export(workdir, "shops", "store_id,opened\n1,2024-02-29\n")
    import_csv(spark, workdir, f"{workdir}/out", {"retail_store": "shops"}, {"retail_store": "store_id INT, opened DATE"})
    assert spark.read.parquet(f"{workdir}/out/retail_store").dtypes == [("store_id", "int"), ("opened", "date")]


def test_a_folder_without_exports_gives_no_rows(spark, workdir):
    assert import_csv(spark, workdir, f"{workdir}/out").count() == 0
