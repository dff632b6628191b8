"""Turn a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents the
stage before it kept. Its result is written to the shared folder and read
again, so a lost executor never sends Spark back beyond one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import language, near_duplicates, packing, quality, secrets
from mercato.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line model, learned from ``labels``, finds bad."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, docs["text"]) >= quality.GOOD_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in none of the learned languages, such as random letters, and fill in a missing ``lang``."""
    prototypes = language.learn_languages(docs)
    found = language.predicted_language(prototypes, docs["text"])
    scored = materialize(docs.withColumn("found", found), "languages")
    floors = language.learn_floors(scored)
    return (scored.where((F.col("found.lang") != language.UNKNOWN)
                         & (F.col("found.score") >= language.least_score(floors)))
            .withColumn("lang", F.coalesce("lang", "found.lang")).drop("found"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 % in common."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 4,096 ids, similar documents next to each other."""
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    return packing.pack_documents(docs, tokenizer, with_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
