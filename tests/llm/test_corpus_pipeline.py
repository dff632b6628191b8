"""The stages in a row: what leaves and what stays."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import language


def test_stages_keep_clean_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = before = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables), name)
        assert docs.columns == before.columns
    assert before.count() > docs.count() > 0.7 * before.count()
    assert docs.where("text like '%token = \"%'").isEmpty()
    packed = corpus_pipeline.pack(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_texts_in_other_languages_leave(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    pick = random.Random(3)
    # Made up for the test: Finnish words in any order, and random letters.
    finnish = ("kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja "
               "omatunto ja heidän on toimittava toisiaan kohtaan veljeyden hengessä").split()
    others = [" ".join(pick.choice(finnish) for _ in range(n)) for n in (20, 300)]
    others += ["".join(pick.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(n)) for n in (150, 3000)]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(others)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), tables).select("doc_id").cache()
    assert kept.where("doc_id < 0").isEmpty()
    clean = spark.read.parquet(f"{tables}/labels.parquet").where(F.col("quality") == 1).join(docs, "doc_id")
    assert clean.join(kept, "doc_id", "left_anti").isEmpty()


def test_floors_come_from_all_texts(spark):
    # One text of each greater length among very many short ones.
    lengths = F.when(F.col("id") < 8, F.pow(F.lit(2), F.col("id") + 3)).otherwise(4).cast("int")
    scored = spark.range(20_000).select(
        F.repeat(F.lit("a"), lengths).alias("text"), F.lit("en").alias("lang"),
        F.struct(F.lit("en").alias("lang"), F.lit(0.5).alias("score")).alias("found"))
    assert language.learn_floors(scored) == dict.fromkeys(range(2, 11), 0.25)
