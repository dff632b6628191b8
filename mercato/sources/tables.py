"""Declared schemas of the retail tables and readers that apply them.

Reading with a declared schema skips inference, fixes column order and types,
and makes a file whose types drift fail at the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_DATE, _TS = T.DateType(), T.TimestampType()
_MONEY, _PCT = T.DecimalType(10, 2), T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Scraped product feed, one row per record, row_pos is the feed position.
    "listings": _schema(
        ("row_pos", _L), ("product_id", _S), ("title", _S), ("category", _S),
        ("rating", _D), ("initial_price", _D), ("discount", _D), ("final_price", _S),
        ("seller_name", _S), ("seller_information", _S), ("variations", _S),
        ("videos", _S), ("what_customers_said", _S)),
    "shop_customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("city", _S), ("state", _S), ("join_date", _DATE)),
    "shop_products": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S), ("brand", _S),
        ("unit_price", _MONEY), ("stock_qty", _I)),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_date", _DATE), ("status", _S),
        ("total_amount", _MONEY), ("updated_at", _TS)),
    "shop_order_items": _schema(
        ("item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", _MONEY), ("discount_pct", _PCT)),
    # Staged change batches for the shop database.
    "batch_orders": _schema(
        ("batch_no", _L), ("order_id", _L), ("customer_id", _L), ("order_date", _DATE),
        ("status", _S), ("total_amount", _MONEY), ("submitted_at", _TS)),
    "batch_items": _schema(
        ("batch_no", _L), ("item_id", _L), ("order_id", _L), ("product_id", _L),
        ("quantity", _I), ("unit_price", _MONEY), ("discount_pct", _PCT)),
    "signups": _schema(
        ("batch_no", _L), ("customer_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("city", _S), ("state", _S), ("join_date", _DATE)),
    # Denormalized sales lines; row_id follows arrival.
    "retail_lines": _schema(
        ("row_id", _L), ("order_id", _S), ("order_date", _DATE), ("ship_date", _DATE),
        ("ship_mode", _S), ("customer_id", _S), ("customer_name", _S), ("segment", _S),
        ("city", _S), ("state", _S), ("postal_code", _S), ("region", _S),
        ("product_id", _S), ("category", _S), ("sub_category", _S), ("product_name", _S),
        ("sales", _D), ("quantity", _I), ("discount", _D), ("profit", _D)),
}

# Primary key column of each table that has one.
PRIMARY_KEYS = {
    "listings": "row_pos",
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "shop_order_items": "item_id",
    "retail_lines": "row_id",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas, in the order named."""
    return [read_table(spark, base_dir, n) for n in names]


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` as an append-only file stream.

    The table is a file ``<name>.parquet`` or a folder of part files with that
    name, in ``base_dir`` or in a folder below it. Files are picked up as they
    appear, with the table's declared schema.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern matches both a file and a folder; the stream reads what lies in the folder.
    return reader.parquet(f"{base_dir.rstrip('/')}/{{,*/}}{name}.parquet")


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` as rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
