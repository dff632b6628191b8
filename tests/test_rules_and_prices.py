"""Rules between columns, keys of several columns, prices in force, default states and email case."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from mercato.operators import dependencies
from mercato.operators.dependencies import candidate_keys, column_dependencies, rows_breaking
from mercato.operators.profiling import most_common
from mercato.plans import prices, sales_analysis


@pytest.mark.parametrize("with_nulls", [False, True])
def test_keys_match_brute_force(spark, with_nulls):
    rng = random.Random(5)
    columns = ["a", "b", "c", "d", "e"]
    rows = list({tuple(rng.choice([None, 1, 2, 3] if c == "e" else range(8)) for c in columns) for _ in range(120)})

    def is_key(s):
        at = [columns.index(c) for c in s]
        values = [tuple(r[i] for i in at) for r in rows]
        return len(set(values)) == len(rows) and (with_nulls or not any(None in v for v in values))

    keys = [set(s) for n in range(1, 6) for s in combinations(columns, n) if is_key(s)]
    least = {frozenset(k) for k in keys if not any(other < k for other in keys)}
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert {frozenset(k) for k in candidate_keys(df, max_columns=5, with_nulls=with_nulls)} == least


def test_only_keys_are_checked_on_all_rows(spark, monkeypatch):
    checked, identifies = [], dependencies._identifies
    monkeypatch.setattr(dependencies, "_identifies", lambda df, key: checked.append(key) or identifies(df, key))
    few = [(F.xxhash64("id", F.lit(i)) % n).alias(f"c{i}") for i, n in enumerate([2, 3, 4, 5, 7, 9])]
    assert candidate_keys(spark.range(200_000).select("id", *few)) == checked == [("id",)]


@pytest.mark.parametrize("few", [0, 10, 1_000])
def test_rules_match_brute_force(spark, monkeypatch, few):
    for name, limit in {"FEW_VALUES": few, "FREQUENT_ROWS": 40, "GROUP_ROWS": 100, "PART_ROWS": 150}.items():
        monkeypatch.setattr(dependencies, name, limit)
    weak = iter(range(6))  # the first hash of each column has two values only, so texts share them
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *of: xxhash64(*of) if next(weak, None) is None else F.pmod(xxhash64(*of), F.lit(2)))
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        order = rng.choice([None, 1, *range(200)])
        customer = "often" if rng.random() < 0.2 else f"c{(order or 0) % 50}"
        rows.append((order, customer, rng.choice([None, "", "a", "A", "a "]), (order or 0) % 7, "same", None))
    columns = ["a", "b", "c", "d", "e", "f"]
    expected = set()
    for i, j in permutations(range(6), 2):
        found = {}
        for row in rows:
            if row[i] is not None and row[j] is not None:
                found.setdefault(row[i], Counter())[row[j]] += 1
        wrong = sum(n.total() - max(n.values()) for n in found.values())
        expected.add((columns[i], columns[j], sum(n.total() for n in found.values()),
                      sum(len(n) > 1 for n in found.values()), wrong, wrong == 0))
    df = spark.createDataFrame(rows, "a int, b string, c string, d int, e string, f string")
    got = column_dependencies(df, columns).collect()
    assert len(got) == 30 and set(map(tuple, got)) == expected
    assert {tuple(r)[2:] for r in column_dependencies(df.limit(0), columns).collect()} == {(0, 0, 0, True)}


def test_rules_store_values_but_not_their_pairs(spark, monkeypatch):
    stored, materialize = [], dependencies.materialize

    def counted(df, label):
        stored.append(materialize(df, label))
        return stored[-1]

    monkeypatch.setattr(dependencies, "materialize", counted)
    df = spark.range(20_000).select("id", *[(F.xxhash64("id", F.lit(i)) % 5_000).alias(f"c{i}") for i in range(4)])
    assert column_dependencies(df, df.columns).count() == 20
    assert sum(step.count() for step in stored) <= 20_000 + 4 * 10_000


def test_rows_breaking_a_rule(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/retail_lines.parquet")
    rules = column_dependencies(lines, ["product_id", "category", "order_id"]).collect()
    for rule in rules:
        assert rows_breaking(lines, rule.determinant, rule.dependent).count() == rule.exceptions
    assert {(r.determinant, r.dependent) for r in rules if r.exceptions < r.line_count / 100} >= {("product_id", "category")}


def test_off_price_lines_add_up(spark, sf01):
    counted = prices.product_price_history(spark, sf01).agg(F.sum("off_price_lines")).first()[0]
    assert prices.off_price_lines(spark, sf01).count() == counted > 0


@pytest.mark.parametrize("months", [1, 12, 40])
def test_quartiles_of_spans(spark, sf01, months):
    sales = {}
    for r in spark.read.parquet(f"{sf01}/retail_lines.parquet").where("order_date IS NOT NULL").collect():
        sales.setdefault(r.order_date.year * 12 + r.order_date.month - 1, []).append(r.sales)
    got = sales_analysis.sales_quartiles_any_span(spark, sf01, months).collect()
    assert {r.order_year * 12 + r.order_month - 1 for r in got} == set(sales)
    for r in got:
        last = r.order_year * 12 + r.order_month - 1
        values = sorted(v for m in range(last - months + 1, last + 1) for v in sales.get(m, []) if v is not None)
        assert r.n == len(values)
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            slack = 0.01 * r.n + 1
            assert value in values
            assert bisect_left(values, value) + 1 - slack <= q * r.n <= bisect_right(values, value) + slack


def test_default_state(spark):
    states = spark.createDataFrame([("Texas",), ("Texas",), ("Florida",), (None,)], "state string")
    assert states.select(most_common(states, "state", "Florida")).first()[0] == "Florida"
    assert states.select(most_common(states, "state", "Ohio")).first()[0] == "Texas"
