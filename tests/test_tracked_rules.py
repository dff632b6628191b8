"""Rules checked from changes alone find what a full audit finds."""

import random
import re

from pyspark.sql import functions as F

from mercato.operators import tracked_rules
from mercato.operators.constraints import flag_rules
from mercato.plans.integrity import shop_rules
from mercato.session import new_run_dir

CUSTOMERS, ORDERS = "customer_id long, email string", "order_id long, customer_id long"


def _audit(tables, rules):
    """Rows that break each rule, by the full audit."""
    found = {}
    for table in tables:
        flagged = flag_rules(tables, table, rules).select(F.explode("broken").alias("b"))
        found.update({r.rule: r["count"] for r in flagged.groupBy("b.rule").count().collect()})
    return found


def test_changes_add_up_to_a_full_audit(spark, monkeypatch):
    monkeypatch.setattr(tracked_rules, "FOLD_AFTER", 2)
    rng = random.Random(6)
    rules = [r for r in shop_rules() if r.table in ("shop_customers", "shop_orders")]
    store, held = new_run_dir(spark, "tracked_rules_test"), {"shop_customers": [], "shop_orders": []}
    known = {}

    def frames(rows):
        return {"shop_customers": spark.createDataFrame(rows["shop_customers"], CUSTOMERS),
                "shop_orders": spark.createDataFrame(rows["shop_orders"], ORDERS)}

    for _ in range(5):
        added = {"shop_customers": [(rng.choice([None, *range(30)]), rng.choice([None, "a@x", "A@x", "b@x", "", "l" * 101]))
                                    for _ in range(8)],
                 "shop_orders": [(rng.choice([None, *range(40)]), rng.choice([None, 7, 7, 7, *range(40)])) for _ in range(12)]}
        removed = {t: rng.sample(rows, len(rows) // 3) for t, rows in held.items()}
        changes = tracked_rules.apply_change(spark, store, rules, frames(added), frames(removed)).collect()
        for table, rows in removed.items():
            for row in rows:
                held[table].remove(row)
            held[table] += added[table]
        for c in changes:
            assert known.pop((c.rule, c.value), 0) == c.rows_before
            if c.rows_after:
                known[c.rule, c.value] = c.rows_after
        assert {(r.rule, r.value): r.rows for r in tracked_rules.broken_values(spark, store).collect()} == known
        by_rule = {}
        for (rule, _), rows in known.items():
            by_rule[rule] = by_rule.get(rule, 0) + rows
        assert by_rule == _audit(frames(held), rules)


def test_a_change_reads_only_counts_of_its_values(spark):
    rules = [r for r in shop_rules() if r.kind == "primary_key" and r.table == "shop_orders"]
    store = new_run_dir(spark, "tracked_rules_slots")
    tracked_rules.apply_change(spark, store, rules, {"shop_orders": spark.range(5000).toDF("order_id")})
    repeated = tracked_rules.apply_change(spark, store, rules, {"shop_orders": spark.createDataFrame([(17,)], "order_id long")})
    assert [(r.value, r.rows_before, r.rows_after) for r in repeated.collect()] == [("17", 0, 2)]
    assert re.search(r"PartitionFilters: \[[^\]]*slot", repeated._jdf.queryExecution().toString())
    nothing = tracked_rules.apply_change(spark, store, rules, {"shop_orders": spark.range(0).toDF("order_id")})
    assert nothing.count() == 0
