"""Versioned outputs with commit markers, for jobs that must publish all or nothing.

A job writes each new version of its tables into a fresh, uniquely named
folder and, only after every table in it is complete, writes a small commit
marker naming the version and that folder. Readers and restarts follow the
markers alone: a run stopped half-way leaves an unnamed folder that nobody
reads, and the retry writes a new folder of its own, so nothing is ever
overwritten or deleted. Markers are written through Spark, so the store may
live on any file system Spark can write.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("info", T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    info: dict


def new_version_dir(store: str, version: int) -> str:
    """A folder no other attempt uses, for writing ``version``."""
    return f"{store.rstrip('/')}/v{version:08d}-{uuid.uuid4().hex[:12]}"


def commits(spark: SparkSession, store: str) -> list[Commit]:
    """Every committed version, oldest first (one marker per version counts)."""
    try:
        rows = (spark.read.schema(_MARKER_SCHEMA).json(f"{store.rstrip('/')}/_commits/*")
                .groupBy("version").agg(F.min(F.struct("path", "info")).alias("m"))
                .orderBy("version").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Commit(int(r["version"]), r["m"]["path"], json.loads(r["m"]["info"])) for r in rows]


def latest_commit(spark: SparkSession, store: str) -> Commit | None:
    """The newest committed version, or None."""
    found = commits(spark, store)
    return found[-1] if found else None


def commit(spark: SparkSession, store: str, version: int, path: str, info: dict) -> None:
    """Publish ``version`` stored in ``path``; call only after its tables are written."""
    marker = spark.createDataFrame([(version, path, json.dumps(info))], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(
        f"{store.rstrip('/')}/_commits/{version:08d}-{uuid.uuid4().hex[:12]}")
