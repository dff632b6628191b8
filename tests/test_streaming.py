"""Streams and incremental runs: restarts neither lose nor double-count rows."""

import datetime as dt
import itertools
import os
import tempfile
import time
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute_force
from mercato.plans import changes
from mercato.sources.commits import commits
from mercato.sources.tables import SCHEMAS, read_table, stream_folder, stream_table
from mercato.streaming import jobs, order_batches, sync
from mercato.streaming.publish import read_snapshot
from oracle import assert_matches, duckdb_rows, normalize


_ARRIVALS = itertools.count()


def _land(folder: Path, part: str, name: str, table: pa.Table) -> None:
    """Drop one arriving file of table ``name`` into the watched folder.

    File streams take new files in modification-time order; files written
    within the same millisecond would tie, so each gets its own later time.
    """
    (folder / part).mkdir(parents=True)
    path = folder / part / f"{name}.parquet"
    pq.write_table(table, path)
    stamp = time.time() - 3600 + next(_ARRIVALS)
    os.utime(path, (stamp, stamp))


def _read(tables_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{tables_dir}/{name}.parquet")


def _split(table: pa.Table, col: str, parts: int) -> list[pa.Table]:
    """The table in ``col`` order, cut into ``parts`` consecutive files."""
    table = table.sort_by(col)
    size = -(-table.num_rows // parts)
    return [table.slice(i, size) for i in range(0, table.num_rows, size)]


def test_monthly_sales_survive_restarts(spark, sf01):
    lines = _read(sf01, "retail_lines")
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    run = tempfile.mkdtemp(prefix="run-")
    store, checkpoint = f"{run}/result", f"{run}/checkpoint"
    pieces = _split(lines, "row_id", 3)
    _land(landing, "p0", "retail_lines", pieces[0])
    jobs.keep_monthly_sales(stream_table(spark, str(landing), "retail_lines"), store, checkpoint)
    first = read_snapshot(spark, store, jobs.MONTHLY_SALES_COLUMNS)
    assert first.agg(F.sum("order_count")).first()[0] == pieces[0].num_rows
    for k, piece in enumerate(pieces[1:], start=1):
        _land(landing, f"p{k}", "retail_lines", piece)
    # A new query object on the same checkpoint: the restart resumes after batch 0.
    jobs.keep_monthly_sales(stream_table(spark, str(landing), "retail_lines", 1), store,
                            checkpoint)
    jobs.keep_monthly_sales(stream_table(spark, str(landing), "retail_lines"), store, checkpoint)
    final = read_snapshot(spark, store, jobs.MONTHLY_SALES_COLUMNS)
    assert_matches(final, sf01, """
        SELECT CAST(year(order_date) AS INTEGER) AS order_year,
               CAST(month(order_date) AS INTEGER) AS order_month,
               count(*) AS order_count, sum(sales) AS total_sales
        FROM retail_lines GROUP BY ALL""")


def test_first_seen_keeps_earliest_record_across_restarts(spark, odd):
    feed = _read(odd, "listings")
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    run = tempfile.mkdtemp(prefix="run-")
    for k, piece in enumerate(_split(feed, "row_pos", 4)):
        _land(landing, f"p{k}", "listings", piece)
        jobs.keep_first_seen(stream_table(spark, str(landing), "listings"), f"{run}/result",
                             f"{run}/checkpoint")
    result = jobs.read_first_seen(spark, f"{run}/result")
    assert_matches(result, odd, """
        SELECT * FROM listings
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1""")


def test_streamed_order_batches_equal_the_batch_job(spark, odd):
    names = ("batch_orders", "batch_items", "shop_orders", "shop_order_items", "shop_products",
             "shop_customers")
    frames = {n: pd.read_parquet(f"{odd}/{n}.parquet") for n in names}
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    for k, piece in enumerate(_split(_read(odd, "batch_orders"), "submitted_at", 3)):
        _land(landing, f"o{k}", "batch_orders", piece)
    for k, piece in enumerate(_split(_read(odd, "batch_items"), "batch_no", 3)):
        _land(landing, f"i{k}", "batch_items", piece)
    t = {n: read_table(spark, odd, n) for n in names[2:]}
    base = changes.ShopState(t["shop_orders"], t["shop_order_items"], t["shop_products"])
    got = order_batches.keep_order_batches(
        spark, stream_table(spark, str(landing), "batch_orders", 1),
        stream_table(spark, str(landing), "batch_items", 1), base, t["shop_customers"],
        tempfile.mkdtemp(prefix="run-"))
    want, _ = brute_force.order_batches(*frames.values())
    assert {r.batch_no: (r.accepted, r.orders_added, r.items_added)
            for r in got.collect()} == want


def test_half_arrived_batch_waits_and_late_rows_are_kept(spark, odd):
    names = ("batch_orders", "batch_items", "shop_orders", "shop_order_items", "shop_products",
             "shop_customers")
    frames = {n: pd.read_parquet(f"{odd}/{n}.parquet") for n in names}
    orders, items = _read(odd, "batch_orders"), _read(odd, "batch_items").sort_by("batch_no")
    numbers = items.column("batch_no").to_pylist()
    cut = next(i for i in range(len(numbers) // 2, len(numbers)) if numbers[i] == numbers[i - 1])
    t = {n: read_table(spark, odd, n) for n in names[2:]}
    base = changes.ShopState(t["shop_orders"], t["shop_order_items"], t["shop_products"])
    landing, run = Path(tempfile.mkdtemp(prefix="landing-")), tempfile.mkdtemp(prefix="run-")

    def arrive(name, pieces, complete_through=None):
        for table, piece in pieces:
            _land(landing, f"{name}-{table}", table, piece)
        return order_batches.keep_order_batches(
            spark, stream_table(spark, str(landing), "batch_orders"),
            stream_table(spark, str(landing), "batch_items"), base, t["shop_customers"], run,
            complete_through).collect()

    first = arrive("a", [("batch_orders", orders), ("batch_items", items.slice(0, cut))], numbers[cut] - 1)
    assert first and max(r.batch_no for r in first) < numbers[cut]
    got = arrive("b", [("batch_items", items.slice(cut))])
    want, _ = brute_force.order_batches(*frames.values())
    assert {r.batch_no: (r.accepted, r.orders_added, r.items_added) for r in got} == want
    again = arrive("c", [("batch_items", items.slice(0, 3))])
    assert sorted(again) == sorted(got)
    assert order_batches.late_rows(spark, run).count() == 3


def test_stream_table_reads_a_folder_of_parts(spark, sf01):
    tables = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, sf01, "retail_lines").repartition(3).write.parquet(f"{tables}/retail_lines.parquet")
    parts = {tuple(r) for r in jobs.stream_monthly_sales(spark, tables).select("order_month", "order_count").collect()}
    whole = {tuple(r) for r in jobs.stream_monthly_sales(spark, sf01).select("order_month", "order_count").collect()}
    assert parts == whole and parts


def test_daily_intake_counts_late_rows_in_their_own_date(spark, odd):
    frame = _read(odd, "batch_orders")
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    run = tempfile.mkdtemp(prefix="run-")
    for k, piece in enumerate(_split(frame, "submitted_at", 3)):
        _land(landing, f"p{k}", "batch_orders", piece)
        jobs.keep_daily_intake(stream_table(spark, str(landing), "batch_orders"),
                               f"{run}/result", f"{run}/checkpoint")
    result = read_snapshot(spark, f"{run}/result", jobs.DAILY_INTAKE_COLUMNS)
    assert_matches(result, odd, """
        SELECT order_date, count(*) AS order_rows,
               CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
        FROM batch_orders GROUP BY order_date""")


def test_incremental_sync_upserts_latest_versions(spark, sf01):
    orders = read_table(spark, sf01, "shop_orders")
    store = tempfile.mkdtemp(prefix="sync-")
    cut = orders.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    sync.sync_once(spark, orders.filter(F.col("updated_at") <= F.lit(cut)), store)
    # Later changes: ten orders change status a day after the newest row, and
    # the even ones also move to another month (so their part changes).
    newest = orders.agg(F.max("updated_at")).first()[0]
    changed = (orders.orderBy("order_id").limit(10)
               .withColumn("status", F.lit("Cancelled"))
               .withColumn("order_date", F.when(F.col("order_id") % 2 == 0,
                                                F.lit(dt.date(2019, 6, 1)))
                           .otherwise(F.col("order_date")))
               .withColumn("updated_at", F.lit(newest + dt.timedelta(days=1))))
    source = orders.unionByName(changed)
    copy = sync.sync_once(spark, source, store)
    again = sync.sync_once(spark, source, store)
    expected = normalize([tuple(r) for r in sync.newest_per_key(
        source, "order_id", "updated_at").collect()])
    assert normalize([tuple(r) for r in copy.collect()]) == expected
    assert normalize([tuple(r) for r in again.collect()]) == expected
    assert copy.count() == orders.count()
    cols, _ = duckdb_rows(sf01, "SELECT * FROM shop_orders LIMIT 0")
    assert copy.columns == cols
    assert copy.filter(F.col("status") == "Cancelled").join(
        changed.select("order_id"), "order_id", "left_semi").count() == 10
    assert SCHEMAS["shop_orders"].fieldNames() == copy.columns
    moved = copy.filter(F.col("order_date") == dt.date(2019, 6, 1)).count()
    assert moved == changed.filter(F.col("order_id") % 2 == 0).count() > 0


def test_incremental_sync_rewrites_only_touched_months(spark, sf01):
    orders = read_table(spark, sf01, "shop_orders")
    store = tempfile.mkdtemp(prefix="sync-")
    sync.sync_once(spark, orders, store)
    newest = orders.agg(F.max("updated_at")).first()[0]
    changed = (orders.orderBy("order_id").limit(10)
               .withColumn("order_date", F.lit(dt.date(2019, 6, 1)))
               .withColumn("updated_at", F.lit(newest + dt.timedelta(hours=1))))
    sync.sync_once(spark, orders.unionByName(changed), store)
    first, second = commits(spark, store)[:2]
    rewritten = {p for p, path in second.info["parts"].items()
                 if first.info["parts"].get(p) != path}
    old_months = {r[0] for r in orders.orderBy("order_id").limit(10)
                  .select(sync.month_part("order_date")).collect()}
    # The new month of the moved orders, and the months they left; nothing else.
    assert rewritten == ((old_months | {"2019-06"}) & set(second.info["parts"]))
    assert len(second.info["parts"]) > len(rewritten)


def test_stream_folder_reads_spark_written_parts(spark, sf01):
    landing = tempfile.mkdtemp(prefix="landing-") + "/retail_lines"
    lines = read_table(spark, sf01, "retail_lines")
    middle = lines.agg(F.max("row_id")).first()[0] // 2
    lines.filter(F.col("row_id") <= middle).write.parquet(landing)
    run = tempfile.mkdtemp(prefix="run-")
    jobs.keep_monthly_sales(stream_folder(spark, landing, "retail_lines"), f"{run}/result",
                            f"{run}/checkpoint")
    lines.filter(F.col("row_id") > middle).write.mode("append").parquet(landing)
    jobs.keep_monthly_sales(stream_folder(spark, landing, "retail_lines"), f"{run}/result",
                            f"{run}/checkpoint")
    result = read_snapshot(spark, f"{run}/result", jobs.MONTHLY_SALES_COLUMNS)
    assert_matches(result, sf01, """
        SELECT CAST(year(order_date) AS INTEGER) AS order_year,
               CAST(month(order_date) AS INTEGER) AS order_month,
               count(*) AS order_count, sum(sales) AS total_sales
        FROM retail_lines GROUP BY ALL""")
