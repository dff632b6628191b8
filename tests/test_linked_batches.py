"""Chains of dependent batches, and the connected groups that they are settled in."""

import random

import pytest

from mercato.operators.batches import resolve_in_order
from mercato.operators.components import connected_components


def walk(ok, claims, needs):
    """Decide the batches one after the other."""
    added, accepted = set(), {}
    for batch in sorted(ok):
        accepted[batch] = bool(ok[batch] and not claims.get(batch, set()) & added
                               and needs.get(batch, set()) <= added)
        if accepted[batch]:
            added |= claims.get(batch, set())
    return accepted


def decided(spark, ok, claims, needs):
    keyed = [spark.createDataFrame([(b, k) for b, keys in side.items() for k in keys], "batch_no long, key string")
             for side in (claims, needs)]
    batches = spark.createDataFrame(list(ok.items()), "batch_no long, static_ok boolean")
    return {r.batch_no: r.accepted for r in resolve_in_order(batches, *keyed).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_links(spark, seed):
    rng = random.Random(seed)
    ok = {b: rng.random() < 0.9 for b in range(400)}
    claims = {b: {f"k{rng.randrange(300)}" for _ in range(2)} | ({"hot"} if b % 3 == 0 else set()) for b in ok}
    needs = {b: {f"k{rng.randrange(300)}"} - claims[b] for b in ok if rng.random() < 0.6}
    assert decided(spark, ok, claims, needs) == walk(ok, claims, needs)


def chain_jobs(spark, length):
    """Each batch needs the order of the batch before; some break the chain, some start a new one."""
    group = f"chain of {length}"
    spark.sparkContext.setJobGroup(group, group)
    batches = spark.range(length).selectExpr("id AS batch_no", "id % 1000 != 500 AS static_ok")
    claims = spark.range(length).selectExpr("id AS batch_no", "concat('o', id) AS key")
    needs = spark.range(length).where("id % 2000 > 0").selectExpr("id AS batch_no", "concat('o', id - 1) AS key")
    got = {r.batch_no: r.accepted for r in resolve_in_order(batches, claims, needs).collect()}
    spark.sparkContext.setJobGroup("", "")
    assert got == {b: b % 2000 < 500 for b in range(length)}
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_long_chains_take_no_more_jobs(spark):
    assert chain_jobs(spark, 10_000) <= chain_jobs(spark, 2000) + 5


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(2000), rng.randrange(2000)) for _ in range(900)] + [(5000, 5000 + i) for i in range(500)]
    links += [(9000 + i, 9001 + i) for i in range(700)]
    least = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= low < max(least[a], least[b])
            least[a] = least[b] = low
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a int, b int").repartition(5))
    assert {r.node: r.component for r in got.collect()} == {n: least[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
