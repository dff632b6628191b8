"""Copies laid out by two columns: complete, and read by either column from few files."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.sources.layouts import files_with, read_interleaved, with_interleaved_key, write_interleaved


def test_reads_by_either_column_skip_most_files(spark, tmp_path):
    # A third of all rows belong to customer 7, and some have no date or no customer.
    rows = spark.range(40_000).select(
        F.expr("date_add(date'2021-01-01', int(pmod(xxhash64(id), 1400)))").alias("day"),
        F.expr("if(id % 3 = 0, 7, pmod(xxhash64(id, 1), 5000))").alias("customer"), "id")
    rows = rows.withColumn("day", F.expr("if(id % 97 = 0, null, day)")).withColumn(
        "customer", F.expr("if(id % 89 = 0, null, customer)"))
    path = str(tmp_path / "copy")
    write_interleaved(rows, ["day", "customer"], path, 64)
    written = spark.read.parquet(f"{path}/rows")
    assert written.count() == 40_000 and written.exceptAll(rows).isEmpty()
    limits = spark.read.parquet(f"{path}/limits")
    files, largest = limits.agg(F.count("file"), F.max("rows")).first()
    assert files > 50 and largest < 4 * 40_000 / 64
    week = (dt.date(2023, 5, 1), dt.date(2023, 5, 7))
    for wanted, share in (({"day": week}, 0.35), ({"customer": (4000, 4000)}, 0.35),
                          ({"day": week, "customer": (4000, 4100)}, 0.1), ({"customer": (9000, 9999)}, 0)):
        assert len(files_with(spark, path, wanted)) <= share * files, wanted
        same = rows
        for col, (lo, hi) in wanted.items():
            same = same.where(F.col(col).between(F.lit(lo), F.lit(hi)))
        got = read_interleaved(spark, path, rows.schema, wanted)
        assert sorted(r.id for r in got.collect()) == sorted(r.id for r in same.collect())


def test_key_of_few_values_and_of_none(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (None, 2)], "a int, b int")
    keys = {(r.a, r.b): r.k for r in with_interleaved_key(rows, ["a", "b"], "k").collect()}
    assert keys[1, 1] == 0 and keys[1, 1] < keys[2, 1] < keys[1, 2] < keys[2, 2] and keys[None, 2] == keys[1, 2]
    empty = with_interleaved_key(rows.where("a > 5"), ["a", "b"], "k")
    assert empty.columns == ["a", "b", "k"] and empty.count() == 0
