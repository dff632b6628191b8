"""Changing the shop tables: staged sign-ups, stock decrements and order batches.

Staged rows carry a ``batch_no``; batches apply in ascending order, each all or
nothing against the state the earlier accepted batches left. The jobs keep
their results in a *store* folder: every run writes a new version of the
tables with the decisions and violations into a fresh folder, then commits it
with a marker naming that folder and the last decided batch. A restart reads
the newest committed version and continues after that batch, so no batch is
applied twice and a run stopped half-way leaves nothing visible.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.batches import owners, resolve_in_order
from mercato.plans.integrity import EMAIL_MAX_LENGTH
from mercato.session import materialize, new_run_dir
from mercato.sources.commits import Commit, commit, commits, latest_commit, new_version_dir
from mercato.sources.tables import read_table

DECISION_COLUMNS = "batch_no bigint, accepted boolean, orders_added bigint, items_added bigint"
SIGNUP_DECISION_COLUMNS = ("batch_no bigint, accepted boolean, rows_in_batch bigint, "
                           "failed_rows bigint")


def _key(prefix: str, col: str) -> Column:
    return F.concat(F.lit(prefix), F.col(col).cast("string"))


def _present(df: DataFrame, col: str, table: DataFrame, table_col: str) -> DataFrame:
    """The distinct non-NULL values of ``df.col`` that ``table.table_col`` holds.

    The staged rows are few and the table is large, so the table is streamed
    past the staged values (a semi join whose build side is the staged
    values, broadcast when Spark's size check allows) instead of shuffling
    every key of the table; only the matches are made distinct.
    """
    wanted = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    held = table.select(F.col(table_col).alias("_v")).filter(F.col("_v").isNotNull())
    return held.join(wanted, "_v", "left_semi").distinct()


def _in(df: DataFrame, col: str, table: DataFrame, table_col: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``col`` is among ``table``'s values."""
    return df.join(_present(df, col, table, table_col), F.col(col) == F.col("_v"), "left_semi")


def _not_in(df: DataFrame, col: str, table: DataFrame, table_col: str) -> DataFrame:
    """Rows of ``df`` with a non-NULL ``col`` that ``table`` does not hold."""
    present = _present(df, col, table, table_col)
    return df.filter(F.col(col).isNotNull()).join(present, F.col(col) == F.col("_v"),
                                                  "left_anti")


def _repeated_in_batch(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` occurs more than once in their batch."""
    counts = (df.filter(F.col(col).isNotNull()).groupBy("batch_no", col)
              .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n"))
    return df.join(counts, ["batch_no", col], "left_semi")


def _violation(df: DataFrame, rule: str, key_col: str) -> DataFrame:
    return df.select("batch_no", F.lit(rule).alias("rule"),
                     F.col(key_col).cast("string").alias("row_key"))


def _batch_numbers(*frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select("batch_no") for f in frames]).distinct()


def _static(batches: DataFrame, violations: DataFrame) -> DataFrame:
    failing = violations.select("batch_no").distinct().withColumn("_bad", F.lit(True))
    return batches.join(failing, "batch_no", "left").select(
        "batch_no", F.col("_bad").isNull().alias("static_ok"))


# ---------------------------------------------------------------- order batches

@dataclass
class ShopState:
    """The tables an order batch changes."""
    orders: DataFrame
    items: DataFrame
    products: DataFrame


def decide_order_batches(staged_orders: DataFrame, staged_items: DataFrame, state: ShopState,
                         customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide staged order batches against ``state``.

    A batch is accepted when its order ids are new to the state and unique in
    the batch, its non-NULL customer ids exist, its item ids are new and
    unique, each line's non-NULL order id is in the state or the batch, and
    each non-NULL product id exists. Returns ``(decisions, violations)``:
    ``(batch_no, accepted)`` and ``(batch_no, rule, row_key)`` for rejected
    batches.
    """
    batches = _batch_numbers(staged_orders, staged_items)
    static = reduce(DataFrame.unionByName, [
        _violation(_in(staged_orders, "order_id", state.orders, "order_id"),
                   "order_id_exists", "order_id"),
        _violation(_repeated_in_batch(staged_orders, "order_id"), "order_id_repeated", "order_id"),
        _violation(_not_in(staged_orders, "customer_id", customers, "customer_id"),
                   "customer_missing", "order_id"),
        _violation(_in(staged_items, "item_id", state.items, "item_id"),
                   "item_id_exists", "item_id"),
        _violation(_repeated_in_batch(staged_items, "item_id"), "item_id_repeated", "item_id"),
        _violation(_not_in(staged_items, "product_id", state.products, "product_id"),
                   "product_missing", "item_id"),
    ])
    claims = (staged_orders.select("batch_no", _key("o:", "order_id").alias("key"),
                                   F.lit("order_id_taken").alias("rule"),
                                   F.col("order_id").cast("string").alias("row_key"))
              .unionByName(staged_items.select("batch_no", _key("i:", "item_id").alias("key"),
                                               F.lit("item_id_taken").alias("rule"),
                                               F.col("item_id").cast("string").alias("row_key"))))
    # Lines of orders that are neither in the state nor in their own batch need an
    # earlier accepted batch to have added the order.
    own = staged_orders.select("batch_no", F.col("order_id").alias("_own"))
    outside = (_not_in(staged_items, "order_id", state.orders, "order_id")
               .join(own, (staged_items["batch_no"] == own["batch_no"])
                     & (F.col("order_id") == F.col("_own")), "left_anti"))
    needs = outside.select("batch_no", _key("o:", "order_id").alias("key"),
                           F.lit("order_missing").alias("rule"),
                           F.col("item_id").cast("string").alias("row_key"))
    static, needs = materialize(static, "static"), materialize(needs, "needs")
    decisions = materialize(resolve_in_order(_static(batches, static), claims, needs),
                            "decisions")
    return decisions, _order_violations(decisions, static, claims, needs)


def _order_violations(decisions: DataFrame, static: DataFrame, claims: DataFrame,
                      needs: DataFrame) -> DataFrame:
    """Every broken rule of the rejected batches, including those due to earlier batches."""
    owned = owners(claims, decisions)
    rejected = decisions.filter(~F.col("accepted")).select("batch_no")
    taken = (claims.join(rejected, "batch_no", "left_semi").join(owned, "key")
             .filter(F.col("owner_batch") < F.col("batch_no")))
    need_met = needs.join(owned, "key", "left").filter(
        F.col("owner_batch") < F.col("batch_no")).select("batch_no", "key").distinct()
    unmet = (needs.join(rejected, "batch_no", "left_semi")
             .join(need_met, ["batch_no", "key"], "left_anti"))
    cols = ["batch_no", "rule", "row_key"]
    return (static.join(rejected, "batch_no", "left_semi")
            .unionByName(taken.select(*cols)).unionByName(unmet.select(*cols)))


def apply_decided_orders(staged_orders: DataFrame, staged_items: DataFrame, state: ShopState,
                         decisions: DataFrame
                         ) -> tuple[ShopState, DataFrame, DataFrame, DataFrame]:
    """The state after the accepted batches, one summary row per batch, and the added rows.

    Stock drops by the summed quantity of each product's accepted lines; the
    lines are summed per product before the join, so a product on a large
    share of the lines is one row by then.
    """
    accepted = decisions.filter(F.col("accepted")).select("batch_no")
    new_orders = staged_orders.join(accepted, "batch_no", "left_semi")
    new_items = staged_items.join(accepted, "batch_no", "left_semi")
    used = (new_items.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("quantity").alias("_used")))
    products = state.products.join(used, "product_id", "left").withColumn(
        "stock_qty", (F.col("stock_qty") - F.coalesce("_used", F.lit(0))).cast("int")
    ).select(*state.products.columns)
    new_orders = new_orders.select(*state.orders.columns)
    new_items = new_items.select(*state.items.columns)
    after = ShopState(state.orders.unionByName(new_orders), state.items.unionByName(new_items),
                      products)
    n_orders = staged_orders.groupBy("batch_no").agg(F.count(F.lit(1)).alias("_o"))
    n_items = staged_items.groupBy("batch_no").agg(F.count(F.lit(1)).alias("_i"))
    summary = (decisions.join(n_orders, "batch_no", "left").join(n_items, "batch_no", "left")
               .select("batch_no", "accepted",
                       F.when(F.col("accepted"), F.coalesce("_o", F.lit(0))).otherwise(0)
                       .cast("long").alias("orders_added"),
                       F.when(F.col("accepted"), F.coalesce("_i", F.lit(0))).otherwise(0)
                       .cast("long").alias("items_added")))
    return after, summary, new_orders, new_items


def _staged_orders_view(batch_orders: DataFrame) -> DataFrame:
    return batch_orders.select("batch_no", "order_id", "customer_id", "order_date", "status",
                               "total_amount", F.col("submitted_at").alias("updated_at"))


def _versions(spark: SparkSession, store: str, table: str,
              done: list[Commit] | None = None, since_full: bool = False) -> list[str]:
    """The folders of ``table`` in the committed versions, oldest first.

    With ``since_full`` only from the newest version that holds the whole
    table (the first commit, or a compaction) onwards.
    """
    done = commits(spark, store) if done is None else done
    if since_full:
        start = max((i for i, c in enumerate(done) if c.info.get("full")), default=0)
        done = done[start:]
    return [f"{c.path}/{table}" for c in done]


def committed_state(spark: SparkSession, store: str, base: ShopState
                    ) -> tuple[int, ShopState, int | None]:
    """``(version, state, last_batch)`` of the newest commit, or the base state.

    Versions are append-only for orders and lines: version 1 holds the
    starting rows plus the first accepted batches, and each later version
    only the rows its batches added, so a commit never rewrites the large
    tables. Products, whose stock changes in place, are written whole.
    """
    done = commits(spark, store)
    if not done:
        return 0, base, None
    latest = done[-1]
    state = ShopState(
        spark.read.schema(base.orders.schema).parquet(
            *_versions(spark, store, "shop_orders", done, since_full=True)),
        spark.read.schema(base.items.schema).parquet(
            *_versions(spark, store, "shop_order_items", done, since_full=True)),
        spark.read.schema(base.products.schema).parquet(f"{latest.path}/shop_products"))
    return latest.version, state, latest.info["last_batch"]


def apply_order_batches(spark: SparkSession, batch_orders: DataFrame, batch_items: DataFrame,
                        base: ShopState, customers: DataFrame, store: str,
                        max_batches: int | None = None, upto_batch: int | None = None
                        ) -> DataFrame:
    """Apply the staged batches not yet applied, commit, and return all decisions.

    The state starts from the newest committed version in ``store`` (or
    ``base`` when there is none); only batches after its last decided batch
    are considered. With ``max_batches`` at most that many batches are decided
    per commit, and commits repeat until every staged batch is decided. With
    ``upto_batch`` batches after it are left for a later call.
    Staged orders become orders with ``updated_at`` set to their submission time.
    """
    if upto_batch is not None:
        batch_orders = batch_orders.filter(F.col("batch_no") <= upto_batch)
        batch_items = batch_items.filter(F.col("batch_no") <= upto_batch)
    while True:
        version, state, last = committed_state(spark, store, base)
        orders = _staged_orders_view(batch_orders)
        items = batch_items
        if last is not None:
            orders = orders.filter(F.col("batch_no") > last)
            items = items.filter(F.col("batch_no") > last)
        todo = _batch_numbers(orders, items)
        if max_batches:
            bound = todo.orderBy("batch_no").limit(max_batches).agg(F.max("batch_no")).first()[0]
        else:
            bound = todo.agg(F.max("batch_no")).first()[0]
        if bound is None:
            break
        orders = orders.filter(F.col("batch_no") <= bound)
        items = items.filter(F.col("batch_no") <= bound)
        decisions, violations = decide_order_batches(orders, items, state, customers)
        after, summary, added_orders, added_items = apply_decided_orders(
            orders, items, state, decisions)
        if version == 0:
            added_orders = state.orders.unionByName(added_orders)
            added_items = state.items.unionByName(added_items)
        new_dir = new_version_dir(store, version + 1)
        added_orders.write.parquet(f"{new_dir}/shop_orders")
        added_items.write.parquet(f"{new_dir}/shop_order_items")
        after.products.write.parquet(f"{new_dir}/shop_products")
        summary.write.parquet(f"{new_dir}/decisions")
        violations.write.parquet(f"{new_dir}/violations")
        commit(spark, store, version + 1, new_dir,
               {"last_batch": int(bound), "full": version == 0})
    return read_decisions(spark, store, DECISION_COLUMNS)


def compact_order_store(spark: SparkSession, store: str, base: ShopState) -> None:
    """Rewrite the appended orders and lines of ``store`` as one full version.

    Each commit appends its rows as a new folder, so readers of a long-lived
    store open many small folders; compaction writes the current tables whole
    as a new version marked full, and later reads start there. Decisions and
    violations of earlier versions stay where they are.
    """
    version, state, last = committed_state(spark, store, base)
    if not version:
        return
    new_dir = new_version_dir(store, version + 1)
    state.orders.write.parquet(f"{new_dir}/shop_orders")
    state.items.write.parquet(f"{new_dir}/shop_order_items")
    state.products.write.parquet(f"{new_dir}/shop_products")
    spark.createDataFrame([], DECISION_COLUMNS).write.parquet(f"{new_dir}/decisions")
    spark.createDataFrame([], "batch_no bigint, rule string, row_key string").write.parquet(
        f"{new_dir}/violations")
    commit(spark, store, version + 1, new_dir, {"last_batch": last, "full": True})


def read_decisions(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Decisions of every committed version of ``store``."""
    dirs = _versions(spark, store, "decisions")
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def committed_table(spark: SparkSession, store: str, table: str, appended: bool = True
                    ) -> DataFrame:
    """A table as of the newest commit: all versions of an appended table, else the last."""
    latest = latest_commit(spark, store)
    if not latest:
        raise FileNotFoundError(f"nothing committed in {store}")
    if appended:
        return spark.read.parquet(*_versions(spark, store, table, since_full=True))
    return spark.read.parquet(f"{latest.path}/{table}")


# ---------------------------------------------------------------- sign-ups

def decide_signups(signups: DataFrame, customers: DataFrame,
                   max_email_length: int = EMAIL_MAX_LENGTH
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide sign-up batches under the customer key and email rules.

    A row fails if its customer_id is NULL, already taken or repeated in its
    batch, or its email is NULL, too long, already taken (exact text) or
    repeated in its batch; "taken" includes ids and emails added by earlier
    accepted batches. Returns ``(summary, failing_rows)`` where ``summary``
    is one row per batch and ``failing_rows`` has ``(batch_no, customer_id,
    email, rule)`` for rejected batches, and ``accepted_rows`` the customer rows added.
    """
    rows = materialize(signups.withColumn("_row", F.monotonically_increasing_id()), "rows")
    static = reduce(DataFrame.unionByName, [
        rows.filter(F.col("customer_id").isNull()).select("batch_no", "_row",
                                                          F.lit("customer_id_null").alias("rule")),
        _in(rows, "customer_id", customers, "customer_id").select(
            "batch_no", "_row", F.lit("customer_id_exists").alias("rule")),
        _repeated_in_batch(rows, "customer_id").select(
            "batch_no", "_row", F.lit("customer_id_repeated").alias("rule")),
        rows.filter(F.col("email").isNull()).select("batch_no", "_row",
                                                    F.lit("email_null").alias("rule")),
        rows.filter(F.length("email") > max_email_length).select(
            "batch_no", "_row", F.lit("email_too_long").alias("rule")),
        _in(rows, "email", customers, "email").select("batch_no", "_row",
                                                      F.lit("email_exists").alias("rule")),
        _repeated_in_batch(rows, "email").select("batch_no", "_row",
                                                 F.lit("email_repeated").alias("rule")),
    ])
    batches = rows.select("batch_no").distinct()
    claims = (rows.filter(F.col("customer_id").isNotNull())
              .select("batch_no", "_row", _key("c:", "customer_id").alias("key"),
                      F.lit("customer_id_taken").alias("rule"))
              .unionByName(rows.filter(F.col("email").isNotNull())
                           .select("batch_no", "_row", F.concat(F.lit("e:"), "email").alias("key"),
                                   F.lit("email_taken").alias("rule"))))
    # Sign-ups need nothing from earlier batches; only their claims link them.
    no_needs = rows.sparkSession.createDataFrame([], "batch_no bigint, key string")
    static = materialize(static, "static")
    decisions = materialize(resolve_in_order(_static(batches, static), claims, no_needs),
                            "decisions")
    owned = owners(claims, decisions)
    taken = (claims.join(owned, "key").filter(F.col("owner_batch") < F.col("batch_no"))
             .select("batch_no", "_row", "rule"))
    rejected = decisions.filter(~F.col("accepted")).select("batch_no")
    failures = static.unionByName(taken).join(rejected, "batch_no", "left_semi")
    failing_rows = failures.join(rows.select("_row", "customer_id", "email"), "_row").select(
        "batch_no", "customer_id", "email", "rule")
    sizes = rows.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows_in_batch"))
    failed = failures.groupBy("batch_no").agg(F.count_distinct("_row").alias("_failed"))
    summary = (decisions.join(sizes, "batch_no").join(failed, "batch_no", "left")
               .select("batch_no", "accepted", "rows_in_batch",
                       F.when(F.col("accepted"), F.lit(0))
                       .otherwise(F.coalesce("_failed", F.lit(0))).cast("long")
                       .alias("failed_rows")))
    accepted_rows = rows.join(decisions.filter(F.col("accepted")).select("batch_no"),
                              "batch_no", "left_semi").select(*customers.columns)
    return summary, failing_rows, accepted_rows


def insert_signups(spark: SparkSession, signups: DataFrame, customers: DataFrame,
                   store: str) -> DataFrame:
    """Insert the sign-up batches not yet decided, commit, and return all decisions."""
    done = commits(spark, store)
    latest = done[-1] if done else None
    if latest:
        version = latest.version
        state = spark.read.schema(customers.schema).parquet(
            *_versions(spark, store, "shop_customers", done, since_full=True))
        pending = signups.filter(F.col("batch_no") > latest.info["last_batch"])
    else:
        version, state, pending = 0, customers, signups
    bound = pending.agg(F.max("batch_no")).first()[0]
    if bound is not None:
        summary, failing, accepted = decide_signups(pending, state)
        added = accepted if version else state.unionByName(accepted)
        new_dir = new_version_dir(store, version + 1)
        added.write.parquet(f"{new_dir}/shop_customers")
        summary.write.parquet(f"{new_dir}/decisions")
        failing.write.parquet(f"{new_dir}/failing_rows")
        commit(spark, store, version + 1, new_dir,
               {"last_batch": int(bound), "full": version == 0})
    return read_decisions(spark, store, SIGNUP_DECISION_COLUMNS)


# ---------------------------------------------------------------- stock

def decrement_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with stock lowered by the summed quantity of their lines.

    Lines naming no product change nothing; NULL stock stays NULL; the result
    may be negative. Lines are summed per product before the join.
    """
    used = (lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("quantity").alias("_used")))
    return products.join(used, "product_id", "left").withColumn(
        "stock_qty", (F.col("stock_qty") - F.coalesce("_used", F.lit(0))).cast("int")
    ).select(*products.columns)


# ---------------------------------------------------------------- entry points

def apply_staged_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all staged order batches to the shop tables in a fresh store."""
    t = {n: read_table(spark, tables_dir, n) for n in (
        "batch_orders", "batch_items", "shop_orders", "shop_order_items", "shop_products",
        "shop_customers")}
    base = ShopState(t["shop_orders"], t["shop_order_items"], t["shop_products"])
    return apply_order_batches(spark, t["batch_orders"], t["batch_items"], base,
                               t["shop_customers"], new_run_dir(spark, "apply_order_batches"))


def signup_batches_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert all staged sign-up batches into the customer table in a fresh store."""
    return insert_signups(spark, read_table(spark, tables_dir, "signups"),
                          read_table(spark, tables_dir, "shop_customers"),
                          new_run_dir(spark, "signup_batches_insert"))


def stock_decrement_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower stock by all staged lines, write the product table and return the stock."""
    out = new_run_dir(spark, "stock_decrement_update")
    updated = decrement_stock(read_table(spark, tables_dir, "shop_products"),
                              read_table(spark, tables_dir, "batch_items"))
    updated.write.mode("errorifexists").parquet(f"{out}/shop_products")
    return spark.read.parquet(f"{out}/shop_products").select("product_id", "stock_qty")
