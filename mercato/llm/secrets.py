"""Find credentials in texts, linking parts that are only telling together.

Long secret values, access keys and long hexadecimal strings count on their
own. Short passwords, login names and endpoints do not: they are reported when
the parts that complete them stand close by in the same scope, the text
between two empty lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import materialize


class Kind(NamedTuple):
    """A pattern, the group whose length counts, and the least length of a full match."""

    name: str
    pattern: str
    group: int
    least: int


ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
# In the order in which spans with the same start are listed.
BASE = (Kind("assign", ASSIGNMENT, 2, 12), Kind("access", r"AKIA[A-Z0-9]+", 0, 18), Kind("hex", r"[0-9a-f]{16,}", 0, 16))
LOGIN = Kind("login", r"""\b((?i:user_?name|user|login|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)""", 2, 3)
ENDPOINT = Kind("endpoint", r"""\b[a-z][a-z0-9+]*://[^\s"'<>]+|\b(?i:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+""", 0, 6)
SCOPE_END = Kind("scope", r"\n[\x20\t\r]*\n", 0, 2)
SHORT = "passcode"
SHORTEST = 4
KINDS = [*(k.name for k in BASE), SHORT, LOGIN.name, ENDPOINT.name, SCOPE_END.name]
REACH = 200
MATCH_BLOCK = 256
MASK = "[SECRET]"
SPANS = "array<struct<start:int,rank:int,end:int>>"


def _matches(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches as (start, end, size of the group), in code points.

    What lies between the matches comes from splitting the text at them, and the
    lengths of both add up to the positions. They are added up block by block,
    since each addition copies what its block has so far.
    """
    lengths = F.arrays_zip(
        F.transform(F.split(text, kind.pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)), F.length).alias("size"))
    empty = F.array().cast("array<struct<start:int,end:int,size:int>>")

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + part["whole"]
        span = F.struct(start.alias("start"), end.alias("end"), part["size"].alias("size"))
        return F.struct(end.alias("at"), F.array_append(seen["spans"], span).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        before = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        return F.array_append(done, F.aggregate(block, F.struct(before.alias("at"), empty.alias("spans")), add))

    def in_blocks(parts: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(MATCH_BLOCK))
        return F.transform(begins, lambda begin: F.slice(parts, begin, MATCH_BLOCK))

    parts = F.filter(lengths, lambda part: part["whole"].isNotNull())
    blocks = F.flatten(F.transform(F.array(parts), in_blocks))  # the array makes Spark search the text only once
    found = F.flatten(F.aggregate(blocks, F.array().cast("array<struct<at:int,spans:array<struct<start:int,end:int,size:int>>>>"),
                                  add_block)["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(empty)


def _spans(matches: Column, name: str, least: int, below: int | None = None) -> Column:
    fits = F.filter(matches, lambda m: (m["size"] >= least) & (F.lit(True) if below is None else m["size"] < below))
    return F.transform(fits, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(name)).alias("rank"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Secrets of every text (``doc_id``, ``text``; NULL is empty): doc_id, text_hash, base and linked.

    ``base`` holds the spans that count on their own and ``linked`` those of
    weak parts. A short password is linked to a login name, an access key or an
    endpoint with at most ``reach`` characters between them in its scope; a login name
    to a secret; an endpoint needs both. Spans are (start, rank of the kind in
    KINDS, end) in code points, in that order. Repeated rows have equal results.

    Parts near each other are found with windows over their positions, which
    take a sorted pass in each direction however many parts a text has.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    held = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"),
                       *[_matches(text, k).alias(k.name) for k in BASE])
    base = F.array_sort(F.concat(*[_spans(F.col(k.name), k.name, k.least) for k in BASE]))
    short = _spans(F.col("assign"), SHORT, SHORTEST, BASE[0].least)
    held = held.select("doc_id", "text_hash", "text", base.alias("base"), short.alias("short"))
    other = [_spans(_matches(F.col("text"), k), k.name, k.least) for k in (LOGIN, ENDPOINT, SCOPE_END)]
    # Without a secret of any length nothing can be linked.
    weak = F.when((F.size("short") > 0) | (F.size("base") > 0), F.concat("short", *other)).otherwise(F.array().cast(SPANS))
    found = materialize(held.select("doc_id", "text_hash", "base", weak.alias("weak")), "secrets")

    key = ["doc_id", "text_hash"]
    parts = (found.where(F.size("weak") > 0).select(*key, F.explode(F.concat("base", "weak")).alias("part"))
             .select(*key, "part.*"))
    rank = {name: F.col("rank") == i for i, name in enumerate(KINDS)}
    in_order = Window.partitionBy(*key).orderBy("start")
    scope = Window.partitionBy(*key, "scope")

    def near(kind: Column) -> Column:
        """Whether such a part ends shortly before this one starts, or starts shortly after it ends."""
        ended = F.max(F.when(kind, F.col("end"))).over(scope.orderBy("start"))
        begins = F.min(F.when(kind, F.col("start"))).over(scope.orderBy(F.desc("start")))
        return (F.coalesce(F.col("start") - ended <= reach, F.lit(False))
                | F.coalesce(begins - F.col("end") <= reach, F.lit(False)))

    secret = near(rank["assign"] | rank["hex"] | rank[SHORT])
    identity = near(rank["access"] | rank[LOGIN.name])
    endpoint = near(rank[ENDPOINT.name])
    linked = (parts.withColumn("scope", F.sum(rank[SCOPE_END.name].cast("int")).over(in_order))
              .withColumn("whole", F.when(rank[SHORT], identity | endpoint).when(rank[LOGIN.name], secret)
                          .when(rank[ENDPOINT.name], secret & identity).otherwise(False))
              .where("whole").groupBy(*key)
              .agg(F.array_sort(F.collect_set(F.struct("start", "rank", "end"))).alias("linked")))
    linked = linked.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "linked")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return found.join(linked, same, "left").select(
        "doc_id", "text_hash", "base", F.coalesce("linked", F.array().cast(SPANS)).alias("linked"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of each base kind, the SHA-256 of the list of base
    spans, and the list of all spans."""
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size("base") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{k.name}")
              for i, k in enumerate(BASE)]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                                     _listed(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; rows and other columns stay."""
    found = (find_secrets(docs).where((F.size("base") > 0) | (F.size("linked") > 0))
             .select("doc_id", "text_hash", F.array_sort(F.concat("base", "linked")).alias("spans")).distinct())
    text = F.col("row.text")

    def cover(seen: Column, span: Column) -> Column:
        hidden = F.when(span["start"] >= seen["at"], F.concat(
            seen["text"], F.array(F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), F.lit(mask))))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), hidden.otherwise(seen["text"]).alias("text"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("text")), cover,
                         lambda seen: F.concat(F.array_join(seen["text"], ""), F.substring(text, seen["at"] + 1, F.length(text))))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_hash"))
    hidden = F.when(F.col("spans").isNull(), text).otherwise(masked)
    return rows.join(found, same, "left").select(
        *[(hidden if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return report_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
