"""Near-duplicate documents by word shingles.

1. Every text becomes a set of hashed word shingles and a sketch made by fast
   similarity sketching: shingles are hashed into the sketch's bins round after
   round, and later rounds visit each bin in turn, so every bin is filled.
2. Texts with equal sets are one node from here on.
3. Bands of the sketch put texts into buckets; texts of a bucket whose sketches
   agree well enough join a family. Linked texts are in one family except with
   a probability of a few in a million.
4. Inside a family all texts are compared exactly, on their whole sets. Only
   texts of families are sent for this.

Buckets and families of any size are cut into blocks. The blocks of a family are
first compared within themselves, with a few of its texts present in every block;
then only texts that don't hang together with most of the family meet the other
blocks. A task reports which texts hang together, never the single pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.idfilter import may_be_among
from mercato.operators.components import connected_components, least_labels
from mercato.operators.constraints import join_groups
from mercato.session import materialize

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
SKETCH_BINS = 128
MISSED_LINKS = 1e-6
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 500_000
IN_EVERY_BLOCK = 16  # texts of a large family that all of its blocks see
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct hashed shingles of ``size`` words, ascending.

    A-Z count as a-z and words are separated by ASCII white space. A text with
    fewer words has one shingle, all of them; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.array([], dtype=np.uint64)
    each = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    run = each[:len(words) - size + 1]
    for i in range(1, size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + each[i:len(words) - size + 1 + i]
    run = np.sort(_mix(run))
    return run[np.r_[True, run[1:] != run[:-1]]]


def similarity_sketch(sets: list[np.ndarray], bins: int = SKETCH_BINS) -> np.ndarray:
    """Sketches of several non-empty sets, one row of ``bins`` values each.

    The share of equal values in two rows estimates the sets' similarity. Round
    ``i`` hashes each element to a bin and a value; values of earlier rounds are
    smaller. From round ``bins`` on every element goes to bin ``i - bins``, so
    no bin stays empty. Sets whose bins are full take no further part.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.array([], dtype=np.uint64)
    filled = np.full(len(sets) * bins, EMPTY)
    for i in range(2 * bins):
        value = _mix(items + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (value % np.uint64(bins)).astype(np.int64) if i < bins else i - bins
        np.minimum.at(filled, owner * bins + place, (np.uint64(i) << np.uint64(52)) | (value >> np.uint64(12)))
        waiting = (filled.reshape(-1, bins) == EMPTY).any(axis=1)[owner]
        if not waiting.any():
            break
        items, owner = items[waiting], owner[waiting]
    return filled.reshape(-1, bins)


def band_rows(percent: int, bins: int = SKETCH_BINS) -> int:
    """The longest bands with which two texts at the threshold share a bucket almost surely."""
    return max([r for r in range(1, bins) if (1 - (percent / 100) ** r) ** (bins // r) <= MISSED_LINKS] or [1])


def _signatures(docs: DataFrame, words: int, rows: int) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), 500):
                part = frame.iloc[begin:begin + 500]
                sets = [shingle_set(t, words) for t in part["text"]]
                sizes = np.array([len(s) for s in sets])
                sketch = similarity_sketch([s for s in sets if len(s)])
                bands = SKETCH_BINS // rows
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sketch), bands))
                for i in range(rows):
                    keys = _mix(keys) + sketch[:, i:bands * rows:rows]
                keys, low = iter(_mix(keys).view(np.int64)), iter(_mix(sketch).astype(np.uint8))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"), "n_shingles": sizes,
                    "same": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [next(keys) if n else None for n in sizes],
                    "sketch": [next(low).tobytes() if n else None for n in sizes]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, same binary, bands array<long>, sketch binary")


def _block_pairs(members: DataFrame, group: str, own: Column, others: Column) -> DataFrame:
    """Deal each row of a group, which lies in block ``own``, to its pairs with the blocks ``others``."""
    pairs = F.transform(others, lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    return (members.withColumn("own", own.cast("int")).withColumn("pair", F.explode(pairs))
            .select("doc_id", F.col(group).alias("group"), "pair.low", "pair.high"))


def _up_to(blocks: Column) -> Column:
    """The numbers of so many blocks, from 0."""
    return F.sequence(F.lit(0), blocks.cast("int") - 1)


def _whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of sorted rows, cut so that each task's rows stay together, and where each begins."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        starts = _starts(frame)
        if len(starts) > 1:
            yield frame.iloc[:starts[-1]], starts[:-1]
        rest = frame.iloc[starts[-1]:] if len(starts) else None
    if rest is not None and len(rest):
        yield rest, np.array([0])


def _starts(frame: pd.DataFrame) -> np.ndarray:
    keys = frame[["group", "low", "high"]].to_numpy()
    return np.flatnonzero(np.r_[len(keys) > 0, (keys[1:] != keys[:-1]).any(axis=1)][:len(keys)])


def _hanging(ids: np.ndarray, label: np.ndarray) -> pd.DataFrame:
    """A link from each row to the first of its cluster."""
    other = label != np.arange(len(label))
    return pd.DataFrame({"a": ids[other], "b": ids[label[other]]})


def _sketch_links(least: float):
    """Link texts of a bucket whose sketches agree in at least this share of bins."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole_groups(frames):
            group = np.searchsorted(starts, np.arange(len(frame)), side="right")
            sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1)
            label = np.arange(len(frame))
            for step in range(1, len(frame)):
                left = np.flatnonzero(group[step:] == group[:-step])
                if not len(left):
                    break
                left = left[label[left] != label[left + step]]
                left = left[(sketch[left] == sketch[left + step]).mean(axis=1) >= least]
                if len(left):
                    label = least_labels(label, left, left + step)
            yield _hanging(frame["doc_id"].to_numpy(), label)
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union, for all pairs, exactly."""
    size = np.array([len(s) for s in sets])
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    common = count[code] > 1  # a shingle of one text is in no intersection
    column = (np.cumsum(count > 1) - 1)[code[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[common][order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        both += has @ has.T
    return 100 * both >= percent * (size[:, None] + size[None, :] - both)


def _exact_links(words: int, percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole_groups(frames):
            for begin, end in zip(starts, [*starts[1:], len(frame)]):
                part = frame.iloc[begin:end]
                near = linked([shingle_set(t, words) for t in part["text"]], percent)
                left, right = np.nonzero(np.triu(near, 1))
                yield _hanging(part["doc_id"].to_numpy(), least_labels(np.arange(len(part)), left, right))
    return run


def _compare(rows: DataFrame, run) -> DataFrame:
    return (rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "doc_id")
            .mapInPandas(run, "a long, b long"))


def _links_in_families(families: DataFrame, texts: DataFrame, compare) -> DataFrame:
    """Links that connect the texts of each family (``doc_id``, ``family``, ``n_shingles``) as all links would."""
    sizes = families.groupBy(F.col("family").alias("of")).agg(F.ceil(F.greatest(
        F.count("doc_id") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = join_groups(families, sizes, {"family": "of"}, "inner").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    everywhere = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * max(1, BLOCK_TEXTS // IN_EVERY_BLOCK)) == 0
    seen_in = F.when(everywhere, _up_to(F.col("blocks"))).otherwise(F.array("block"))
    within = (dealt.withColumn("low", F.explode(seen_in))
              .select("doc_id", F.col("family").alias("group"), "low", F.col("low").alias("high")))
    links = materialize(_compare(within.join(texts, "doc_id"), compare), "links_in_blocks")

    # Families of several blocks that don't hang together yet: all but the largest part meet all blocks.
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = materialize(large.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
                        .select("doc_id", "family", "blocks", "block", F.coalesce("component", "doc_id").alias("part")), "parts")
    most = (parts.groupBy("family", "part").agg(F.count("doc_id").alias("n")).groupBy(F.col("family").alias("of"))
            .agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("all")).where(F.col("all") > F.col("most.n"))
            .select("of", F.col("most.part").alias("largest"), (F.col("all") - F.col("most.n")).alias("apart"), "all"))
    open_parts = join_groups(parts, most, {"family": "of"}, "inner").withColumn(
        "first", F.ceil(F.col("blocks") * F.col("apart") / F.col("all")))
    in_largest = F.col("part") == F.col("largest")
    own = F.when(in_largest, F.col("first") + F.col("block")).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("first")))
    others = F.when(in_largest, _up_to(F.col("first"))).otherwise(_up_to(F.col("first") + F.col("blocks")))
    across = _block_pairs(open_parts, "family", own, others)
    return links.union(_compare(across.join(texts, "doc_id"), compare))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are near copies of each other.

    Two texts are linked if their sets of ``words``-word shingles have at least
    ``percent`` per cent in common. Returns a row per row of ``docs``: doc_id,
    n_shingles, component_id (the least id reachable over links) and kept (this
    id is the component's). Texts that are NULL or have no words are linked with
    nothing and kept; so is a row without an id, whose component is NULL. Rows
    that repeat an id may share its component. Other columns are not read.
    """
    rows = band_rows(percent)
    signed = materialize(_signatures(docs, words, rows), "signatures")
    named = signed.where(F.col("same").isNotNull() & F.col("doc_id").isNotNull())
    copies = named.groupBy("same").agg(F.min("doc_id").alias("first"))
    firsts = named.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # Buckets with several texts; one of a few thousand texts is compared in blocks.
    bucketed = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (bucketed.groupBy("bucket").agg(F.count("doc_id").alias("n")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))
    place = F.xxhash64("doc_id")
    in_buckets = _block_pairs(join_groups(bucketed, shared.withColumnRenamed("bucket", "of"), {"bucket": "of"}, "inner"),
                              "bucket", F.pmod(place, F.col("blocks")), _up_to(F.col("blocks")))
    # Five standard errors below the threshold, so that a linked pair is not turned away.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / SKETCH_BINS) ** 0.5
    families = connected_components(
        _compare(in_buckets.join(firsts.select("doc_id", "sketch"), "doc_id"), _sketch_links(least)))

    families = materialize(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
                           .join(firsts.select("doc_id", "n_shingles"), "doc_id"), "families")
    texts = docs.where(may_be_among(families.select("doc_id"), "doc_id")).select("doc_id", "text")
    components = connected_components(_links_in_families(families, texts, _exact_links(words, percent)))

    classes = copies.join(components, copies["first"] == components["node"], "left").select(
        "same", F.coalesce("component", "first").alias("class"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "same").join(classes, "same", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document, the least id, of each group of near copies.

    Rows without an id stay. Where ids repeat, so do not rows with equal texts.
    """
    dropped = materialize(near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct(), "dropped")
    # Only texts whose id may be among the dropped ones are dealt out to be looked up.
    asked = F.coalesce(may_be_among(dropped, "doc_id"), F.lit(False))
    rest = docs.where(~asked).unionByName(docs.where(asked).join(dropped, "doc_id", "left_anti").select(*docs.columns))
    named = F.col("doc_id").isNotNull()
    repeated = docs.where(named).groupBy("doc_id").count().where("count > 1")
    return rest if repeated.isEmpty() else rest.where(~named).unionByName(
        rest.where(named).dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, at least 85 % in common."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 85)
