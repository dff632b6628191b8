"""Operations for preparing text corpora and embeddings as training data.

Each module holds one operator: a general function over DataFrames, and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole stored table.
"""
