"""Deciding staged change batches in order, each all or nothing.

A batch is accepted when its rows pass every rule against the state left by
the earlier accepted batches. Most rules only involve the batch itself and the
starting tables; those are checked for all batches at once with joins. What
remains links batches through keys:

- a *claim*: a key the batch adds to the state (a new order or item id, a new
  email). The batch is rejected if an earlier accepted batch added it.
- a *need*: a key the batch requires some earlier accepted batch to have added
  (a line of an order staged in an earlier batch).

The decision of a batch depends only on the decisions of earlier batches that
share a key with it. ``resolve_in_order`` settles them in two steps:

1. A few rounds decide every batch whose earlier neighbours are settled, from
   the earliest accepted and the earliest undecided batch of each key. A key that
   very many batches claim is settled here: the first of them takes it, and the
   others are rejected at once, wherever they lie. No pairs of batches are formed.
2. What is left are chains, in which each batch waits for the one before. Batches
   that hang together form a group, and each group is walked in order by one
   task, so a chain costs the same number of jobs however long it is. A task
   holds the keys added within one group, never the batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.components import connected_components
from mercato.operators.constraints import join_groups
from mercato.session import materialize

ACCEPTED, REJECTED, PENDING = "accepted", "rejected", "pending"
ROUNDS = 2


def _key_stats(claims: DataFrame, status: DataFrame) -> DataFrame:
    """Per key: earliest accepted and earliest pending batch claiming it."""
    joined = claims.join(status, "batch_no")
    return joined.groupBy("key").agg(
        F.min(F.when(F.col("state") == ACCEPTED, F.col("batch_no"))).alias("_acc_min"),
        F.min(F.when(F.col("state") == PENDING, F.col("batch_no"))).alias("_pend_min"))


def _next_round(claims: DataFrame, needs: DataFrame, status: DataFrame) -> DataFrame:
    """``status`` after deciding every batch that waits for no earlier one."""
    stats = _key_stats(claims, status)
    pending = status.filter(F.col("state") == PENDING).select("batch_no")
    b = F.col("batch_no")
    claim_flags = claims.join(pending, "batch_no").join(stats, "key", "left").select(
        "batch_no",
        F.coalesce(F.col("_acc_min") < b, F.lit(False)).alias("_taken"),
        F.coalesce(F.col("_pend_min") < b, F.lit(False)).alias("_wait"),
        F.lit(False).alias("_missing"))
    satisfied = F.coalesce(F.col("_acc_min") < b, F.lit(False))
    waiting = ~satisfied & F.coalesce(F.col("_pend_min") < b, F.lit(False))
    need_flags = needs.join(pending, "batch_no").join(stats, "key", "left").select(
        "batch_no", F.lit(False).alias("_taken"), waiting.alias("_wait"),
        (~satisfied & ~waiting).alias("_missing"))
    per_batch = claim_flags.unionByName(need_flags).groupBy("batch_no").agg(
        F.max("_taken").alias("_taken"), F.max("_wait").alias("_wait"),
        F.max("_missing").alias("_missing"))
    decided = per_batch.select(
        "batch_no",
        F.when(F.col("_taken") | F.col("_missing"), F.lit(REJECTED))
        .when(~F.col("_wait"), F.lit(ACCEPTED)).otherwise(F.lit(PENDING)).alias("_new"))
    return status.join(decided, "batch_no", "left").select(
        "batch_no", F.coalesce("_new", "state").alias("state"))


def _walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the batches of whole groups, which arrive one after the other and in order."""
    def decisions() -> Iterator[tuple[int, str]]:
        rows = chain.from_iterable(f.itertuples(index=False, name=None) for f in frames)
        at, added = None, set()
        for (group, batch), links in groupby(rows, key=itemgetter(0, 1)):
            if group != at:
                at, added = group, set()
            claimed, ok = [], True
            for _, _, key, need, held in links:
                ok &= (held or key in added) == need
                if not need:
                    claimed.append(key)
            if ok:
                added.update(claimed)
            yield batch, ACCEPTED if ok else REJECTED

    found = decisions()
    while part := list(islice(found, 10_000)):
        yield pd.DataFrame(part, columns=["batch_no", "state"])


def _by_group(links: DataFrame, claims: DataFrame, status: DataFrame) -> DataFrame:
    """``status`` after deciding all batches, each group of linked ones in one task."""
    pending = status.filter(F.col("state") == PENDING).select("batch_no")
    settled = status.filter(F.col("state") != PENDING)
    added = (claims.join(settled.filter(F.col("state") == ACCEPTED).select("batch_no"), "batch_no")
             .groupBy(F.col("key").alias("_added")).agg(F.min("batch_no").alias("_by")))
    waiting = materialize(
        join_groups(links.join(pending, "batch_no"), added, {"key": "_added"})
        .select("batch_no", "key", "_need", F.coalesce(F.col("_by") < F.col("batch_no"), F.lit(False)).alias("_held")),
        "waiting")
    unsettled = waiting.filter(~F.col("_held"))
    first = unsettled.groupBy(F.col("key").alias("_key")).agg(F.min("batch_no").alias("b"))
    groups = connected_components(join_groups(unsettled, first, {"key": "_key"}, "inner")
                                  .select(F.col("batch_no").alias("a"), "b"))
    decided = (waiting.join(groups, F.col("batch_no") == F.col("node"), "left")
               .select(F.coalesce("component", "batch_no").alias("_group"), "batch_no", "key", "_need", "_held")
               .repartition("_group").sortWithinPartitions("_group", "batch_no")
               .mapInPandas(_walk, "batch_no long, state string"))
    return settled.select("batch_no", "state").unionByName(decided)


def resolve_in_order(batches: DataFrame, claims: DataFrame, needs: DataFrame) -> DataFrame:
    """Decide batches in ascending ``batch_no``.

    ``batches``: ``(batch_no, static_ok)``; a batch failing a rule of its own
    is rejected whatever came before. ``claims`` and ``needs``:
    ``(batch_no, key)``. Returns ``(batch_no, accepted)``.
    """
    ok = batches.filter(F.col("static_ok")).select("batch_no")
    claims = claims.select("batch_no", "key").join(ok, "batch_no", "left_semi").distinct()
    needs = needs.select("batch_no", "key").join(ok, "batch_no", "left_semi").distinct()

    # Keys linking batches: claimed by several batches, or needed by one.
    multi = (claims.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1).select("key"))
    linking = multi.unionByName(needs.select("key")).distinct()
    # Claims and needs of the linked keys, materialized once for all rounds.
    links = materialize(claims.join(linking, "key", "left_semi").withColumn("_need", F.lit(False))
                        .unionByName(needs.withColumn("_need", F.lit(True))), "links")
    link_claims = links.filter(~F.col("_need")).select("batch_no", "key")
    link_needs = links.filter(F.col("_need")).select("batch_no", "key")
    linked = links.select("batch_no").distinct().withColumn("_linked", F.lit(True))

    status = batches.select("batch_no", "static_ok").join(linked, "batch_no", "left").select(
        "batch_no",
        F.when(~F.col("static_ok"), F.lit(REJECTED))
        .when(F.col("_linked").isNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(PENDING)).alias("state"))
    # Only linked batches can still be pending; the loop works on them alone.
    linked_status = materialize(linked.select("batch_no", F.lit(PENDING).alias("state")),
                                "status")

    def undecided() -> bool:
        return not linked_status.filter(F.col("state") == PENDING).isEmpty()

    for _ in range(ROUNDS):
        if undecided():
            linked_status = materialize(_next_round(link_claims, link_needs, linked_status), "status")
    if undecided():
        linked_status = materialize(_by_group(links, link_claims, linked_status), "status")

    final = (status.join(linked_status.withColumnRenamed("state", "_linked_state"),
                         "batch_no", "left")
             .select("batch_no", F.coalesce("_linked_state", "state").alias("state")))
    return final.select("batch_no", (F.col("state") == ACCEPTED).alias("accepted"))


def owners(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """``(key, owner_batch)``: the accepted batch that added each claimed key.

    At most one accepted batch claims a key, since a later claimer of an
    added key is rejected.
    """
    accepted = decisions.filter(F.col("accepted")).select("batch_no")
    return (claims.join(accepted, "batch_no", "left_semi")
            .groupBy("key").agg(F.min("batch_no").alias("owner_batch")))
