"""Merkle-tree fingerprints of documents.

A text is a tree: the document's sections, their paragraphs (lines), and runs
of up to eight words. Every node's digest covers the digests below it, so equal
roots mean equal texts, and comparing two trees from the root downwards visits
only the branches that differ, which is where the texts were edited.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ranges import range_bounds, range_count, range_of

RUN = re.compile(r"(?:\S+\s*|\s+){1,8}")
LOWEST_ID = -(1 << 63)
COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double, "
            "edit_start long, edit_end long")


class Node(NamedTuple):
    """A branch: its digest, the characters it covers, and the nodes below it."""

    digest: bytes
    chars: int
    below: tuple


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=12).digest()


def _parent(nodes: list[Node]) -> Node:
    return Node(_digest(b"".join([n.digest for n in nodes])), sum([n.chars for n in nodes]), tuple(nodes))


def merkle_tree(text: str) -> Node:
    """The tree of a text. A section ends after an empty line, or after a paragraph whose digest
    says so (one in eight), which keeps the other sections as they were when one is edited."""
    sections, open_section = [], []
    for line in text.split("\n"):
        runs = [Node(_digest(r.encode("utf-8", "surrogatepass")), len(r), ()) for r in RUN.findall(line)]
        paragraph = _parent(runs)
        open_section.append(paragraph._replace(chars=paragraph.chars + 1))
        if not line or paragraph.digest[0] < 32:
            sections.append(_parent(open_section))
            open_section = []
    return _parent(sections + [_parent(open_section)])


def shared_chars(left: Node, right: Node) -> int:
    """Characters below branches that both trees have, wherever they stand."""
    if left.digest == right.digest:
        return left.chars
    shared, ours, theirs = 0, list(left.below), list(right.below)
    while ours and theirs:
        common = Counter([n.digest for n in ours]) & Counter([n.digest for n in theirs])
        ours, same = _without(ours, common)
        theirs, _ = _without(theirs, common)
        shared += same
        ours, theirs = [c for n in ours for c in n.below], [c for n in theirs for c in n.below]
    return shared


def _without(nodes: list[Node], common: Counter) -> tuple[list[Node], int]:
    left, chars, rest = common.copy(), 0, []
    for node in nodes:
        if left[node.digest] > 0:
            left[node.digest] -= 1
            chars += node.chars
        else:
            rest.append(node)
    return rest, chars


def likeness(left: Node, right: Node) -> float:
    """Share of both texts, 0 to 1, that lies below common branches."""
    if left.digest == right.digest:
        return 1.0
    return 2 * shared_chars(left, right) / (left.chars + right.chars)


def _same_chars(left: Node, right: Node, side: int) -> int:
    """Characters before (``side`` 0) or after (``side`` -1) the branches in which two trees differ."""
    chars = 0
    while left.below and right.below:
        ours, theirs = (left.below, right.below) if side == 0 else (left.below[::-1], right.below[::-1])
        # A paragraph's line break isn't a branch of its own; it follows the words.
        chars += 0 if side == 0 else right.chars - sum(n.chars for n in theirs)
        pair = None
        for pair in zip(ours, theirs):
            if pair[0].digest != pair[1].digest:
                break
            chars += pair[1].chars
            pair = None
        if pair is None:
            return chars
        left, right = pair
    return chars


def edited_part(left: Node, right: Node) -> tuple[int, int] | None:
    """Start and end of the part of the right text outside which both texts are equal.

    Only branches that differ are visited. The part is made of whole runs of
    words, so it can begin or end a few words beyond the edit itself. Equal
    texts have none; where text was only taken out, the part may be empty.
    """
    if left.digest == right.digest:
        return None
    # The last paragraph counts a line break that the text doesn't have.
    start, length = _same_chars(left, right, 0), right.chars - 1
    start = min(start, length, left.chars - 1)
    after = max(_same_chars(left, right, -1) - 1, 0)
    return start, length - min(after, length - start, left.chars - 1 - start)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document (``doc_id``, ``text``) and an edited copy of it.

    The next document is the one with the next smaller id, and the greatest one
    after the smallest; a lone document is its own next. The edited text has its
    last half replaced by as many characters from the start of the next one. A
    NULL text is empty, a missing id comes after all others, and rows with equal
    ids follow each other by text. Returns doc_id, n_chars, edited_sha256, both
    fingerprints, how alike the fingerprint is to those of the edited text and
    of the next document, and the characters of the edited text (end exclusive)
    outside which it equals the document, both NULL where nothing changed.

    Each range of ids also receives the first row of the range after it, so
    texts are shuffled once.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(LOWEST_ID)).cast("long").alias("place"))
    bounds = range_bounds(rows, "place", range_count(rows))
    greatest = rows.agg(F.max("place")).first()[0]
    # The greatest row of a range follows the range above; the greatest of all follows the lowest range.
    led = F.col("place").isin(*bounds, greatest)
    above = F.when(F.col("place") == greatest, 0).otherwise(F.col("own") + 1)
    homes = F.filter(F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("lead")),
                             F.when(led, F.struct(above.alias("range"), F.lit(True).alias("lead")))),
                     lambda home: home.isNotNull())
    dealt = (rows.withColumn("own", range_of("place", bounds)).withColumn("home", F.explode(homes))
             .select("doc_id", "text", "place", "home.range", "home.lead"))
    return (dealt.repartitionById(len(bounds) + 1, "range")
            .sortWithinPartitions("lead", F.desc("place"), "text").mapInPandas(_compare, COMPARED))


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting = None
    for frame in frames:
        out = []
        for doc_id, text, lead in zip(frame["doc_id"], frame["text"], frame["lead"]):
            tree = merkle_tree(text) if waiting or not lead else None
            if waiting:
                out.append(_row(*waiting, text, tree))
            waiting = None if lead else (doc_id, text, tree)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in COMPARED.split(", ")]).astype(
            {"doc_id": "Int64", "edit_start": "Int64", "edit_end": "Int64"})


def _row(doc_id: int, text: str, tree: Node, next_text: str, next_tree: Node) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + next_text[:half]
    edited_tree = merkle_tree(edited)
    return (None if pd.isna(doc_id) else int(doc_id), len(text),
            sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), tree.digest.hex(),
            edited_tree.digest.hex(), likeness(tree, edited_tree), likeness(tree, next_tree),
            *(edited_part(tree, edited_tree) or (None, None)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with its neighbour."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
