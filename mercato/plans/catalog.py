"""Product-feed jobs: look at the raw listings, pick listings, and build the catalog.

The raw feed has one row per scraped record with ``row_pos`` giving its place
in the feed. Prices arrive as rupee text, ratings and discounts hold NaN as
well as NULL, and products repeat. The catalog job turns it into one clean row
per product; the other jobs here answer questions on the raw feed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.missing import nan_as_null
from mercato.functions.prices import parse_price, truncate_to_long
from mercato.operators import cleaning, profiling
from mercato.operators.cleaning import price_ignores_discount, repaired_price
from mercato.session import materialize, new_run_dir
from mercato.sources.files import read_csv, write_csv
from mercato.sources.tables import SCHEMAS, read_table

# Placeholders for missing seller fields in the catalog.
CATALOG_FILLS = {
    "seller_name": "Unknown Seller",
    "seller_information": "Not Available",
    "variations": "No Variations",
    "discount": 0.0,
}
# Sparse columns the catalog leaves out.
CATALOG_DROPPED = ("videos", "what_customers_said")
CATALOG_COLUMNS = (
    "product_id", "title", "category", "rating", "initial_price", "discount", "final_price",
    "seller_name", "seller_information", "variations", "price_tier", "final_price_numeric",
    "savings_amount")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listings feed, read with its declared schema."""
    return read_table(spark, tables_dir, "listings")


def feed_view(raw: DataFrame) -> DataFrame:
    """The raw feed as the pick-and-filter jobs see it: NaN as NULL, NULL discount as 0."""
    return nan_as_null(raw).withColumn("discount", F.coalesce(F.col("discount"), F.lit(0.0)))


def _listing_cols(df: DataFrame, with_rating: bool = False) -> DataFrame:
    cols = ["row_pos", "title", "category"] + (["rating"] if with_rating else [])
    return df.select(*cols, "initial_price", "discount")


# ---------------------------------------------------------------- picking listings

def high_rated(raw: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Listings rated ``min_rating`` or better (NULL and NaN ratings never)."""
    # The first filter, on the stored column, reaches the scan; NaN passes it, the second drops it.
    rated = raw.filter(F.col("rating") >= F.lit(min_rating))
    return (feed_view(rated).filter(F.col("rating") >= F.lit(min_rating))
            .select("row_pos", "title", "category", "rating", "initial_price"))


def below_average_price(raw: DataFrame) -> DataFrame:
    """Listings priced strictly below the feed's mean initial price.

    The mean covers every row, repeats included, and is a scalar subquery
    that Spark evaluates once.
    """
    view = feed_view(raw)
    mean = view.agg(F.avg("initial_price")).scalar()
    return _listing_cols(view.filter(F.col("initial_price") < mean))


def best_deals(raw: DataFrame, min_rating: float = 4.0, min_discount: float = 50) -> DataFrame:
    """Listings rated at least ``min_rating`` and discounted at least ``min_discount`` percent."""
    rated = raw.filter(F.col("rating") >= F.lit(min_rating))
    if min_discount > 0:  # a missing discount counts as 0
        rated = rated.filter(F.col("discount") >= F.lit(min_discount))
    view = feed_view(rated)
    return _listing_cols(view.filter((F.col("rating") >= F.lit(min_rating))
                                     & (F.col("discount") >= F.lit(min_discount))), True)


def in_price_range(raw: DataFrame, lo: float = 500, hi: float = 1500) -> DataFrame:
    """Listings with ``lo <= initial_price <= hi``."""
    return _listing_cols(feed_view(raw.filter(F.col("initial_price").between(lo, hi)))
                         .filter(F.col("initial_price").isNotNull()))


def category_ordinals(raw: DataFrame) -> DataFrame:
    """Distinct categories numbered from 1 by first appearance in the feed (NULL included)."""
    return profiling.first_appearance_ordinals(raw, "category", "row_pos")


def parse_picks(picks: str) -> list[int]:
    """Numbers picked in free text: white-space separated tokens made only of digits."""
    return sorted({int(tok) for tok in picks.split() if re.fullmatch(r"[0-9]+", tok)})


def by_category_ordinals(raw: DataFrame, picks: str = "1 3") -> DataFrame:
    """Listings whose category has one of the picked ordinals.

    Unknown numbers and non-numeric tokens are ignored; no valid pick gives
    no rows. The picked categories are at most one per pick, so they are
    broadcast; NULL matches NULL when the NULL category is picked.
    """
    numbers = parse_picks(picks)
    picked = category_ordinals(raw).filter(F.col("ordinal").isin(numbers)).select(
        F.col("category").alias("_picked"))
    view = feed_view(raw)
    matched = view.join(F.broadcast(picked), view["category"].eqNullSafe(picked["_picked"]),
                        "left_semi")
    return _listing_cols(matched)


def head_and_tail(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` first and ``n`` last records in feed order, tagged ``head`` / ``tail``."""
    head = raw.orderBy(F.col("row_pos").asc()).limit(n).select(F.lit("head").alias("side"), "*")
    tail = raw.orderBy(F.col("row_pos").desc()).limit(n).select(F.lit("tail").alias("side"), "*")
    return head.unionByName(tail)


def top_categories(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL categories (exact text), ties by name."""
    return profiling.value_counts(raw, "category", k, "listing_count").select(
        "category", "listing_count", "rank")


def listing_price_quartiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the initial price over every record (NaN as NULL).

    ``percentile_approx`` keeps a fixed-size summary per partition and merges
    them, so memory does not grow with the feed; each returned value is one of
    the prices and its rank is within ``n / accuracy`` of the exact rank.
    """
    prices = nan_as_null(raw).filter(F.col("initial_price").isNotNull())
    q = F.percentile_approx("initial_price", [0.25, 0.5, 0.75], accuracy)
    return prices.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


# ---------------------------------------------------------------- price text

def parsed_prices(raw: DataFrame) -> DataFrame:
    """Every record's price text read as a number and truncated to an integer."""
    value = parse_price("final_price")
    return raw.select("row_pos", value.alias("price_value"),
                      truncate_to_long(value).alias("price_int"))


def unparsable_prices(raw: DataFrame) -> DataFrame:
    """Records whose price text is NULL or not a number: the catalog's quarantine."""
    return raw.filter(parse_price("final_price").isNull()).select(
        "row_pos", "product_id", "final_price")


# ---------------------------------------------------------------- profiles

def shape(raw: DataFrame) -> DataFrame:
    """Row and column count of the raw feed."""
    return profiling.table_shape(raw)


def column_info(raw: DataFrame) -> DataFrame:
    """Column name, position, type and non-missing count of the raw feed."""
    return profiling.column_info(raw)


def missing_report(raw: DataFrame) -> DataFrame:
    """Missing counts and percentages per column of the raw feed."""
    return profiling.missing_report(raw)


def total_missing(raw: DataFrame) -> DataFrame:
    """Missing cells of the raw feed."""
    return profiling.total_missing(raw)


def describe_numeric(raw: DataFrame) -> DataFrame:
    """Summary statistics of rating, initial_price, discount and the parsed final price."""
    view = raw.withColumn("final_price", truncate_to_long(parse_price("final_price")))
    return profiling.describe_numeric(view, ["rating", "initial_price", "discount", "final_price"])


# ---------------------------------------------------------------- the catalog

def catalog_candidates(raw: DataFrame) -> DataFrame:
    """Rows the catalog deduplicates: parsable prices (as integers), sparse columns
    dropped, NaN as NULL, missing seller fields and discount filled."""
    parsed = nan_as_null(raw).withColumn("final_price",
                                         truncate_to_long(parse_price("final_price")))
    kept = cleaning.drop_columns(parsed.filter(F.col("final_price").isNotNull()), CATALOG_DROPPED)
    return cleaning.fill_defaults(kept, CATALOG_FILLS)


def deduplicated_catalog(raw: DataFrame) -> DataFrame:
    """One row per product: the lowest ``row_pos`` per ``product_id`` (NULL is one value).

    Dropping exact repeats first (keeping the lowest position) and then
    keeping the first row per product gives the same rows as keeping the first
    row per product directly, because a product's first row is also the first
    of its exact repeats. So one aggregation does both.
    """
    return cleaning.keep_first(catalog_candidates(raw), ["product_id"], "row_pos")


def clean_catalog(raw: DataFrame, write_kept: bool = False) -> DataFrame:
    """The cleaned, deduplicated, tiered and price-repaired catalog.

    The price tiers need the mean over the kept rows before any row can be
    tiered, so the deduplication feeds two computations. With ``write_kept``
    the kept rows are written once to the shared folder and both read the
    copy, so the deduplication shuffle runs once instead of twice.
    """
    kept = deduplicated_catalog(raw)
    if write_kept:
        kept = materialize(kept, "catalog_kept")
    mean = kept.agg(F.avg("initial_price")).scalar()
    tiered = cleaning.tier_by_mean(kept, "initial_price", mean)
    repaired = cleaning.repair_prices(tiered)
    return cleaning.add_savings(repaired).select(*CATALOG_COLUMNS)


def inconsistent_prices(raw: DataFrame) -> DataFrame:
    """Catalog products whose final price ignores the discount, with the repair."""
    kept = deduplicated_catalog(raw)
    flagged = kept.filter(price_ignores_discount()).withColumn("repaired_price", repaired_price())
    return flagged.select("product_id", "initial_price", "discount", "final_price",
                          "repaired_price",
                          (F.col("repaired_price") >= F.col("initial_price"))
                          .alias("still_inconsistent"))


def total_savings(catalog: DataFrame) -> DataFrame:
    """Sum of savings over the catalog; 0 for an empty catalog."""
    return catalog.agg(F.coalesce(F.sum("savings_amount"), F.lit(0.0)).alias("total_savings"))


def seller_summary(catalog: DataFrame) -> DataFrame:
    """Per seller: products, mean rating and discount, savings and luxury products."""
    return catalog.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("rating").alias("avg_rating"),
        F.avg("discount").alias("avg_discount"),
        F.coalesce(F.sum("savings_amount"), F.lit(0.0)).alias("total_savings"),
        F.count_if(F.col("price_tier") == "Luxury").alias("luxury_products"))


def repeated_records(raw: DataFrame) -> DataFrame:
    """Feed records repeating an earlier record exactly apart from ``row_pos``."""
    return cleaning.earlier_repeats(raw, "row_pos", "first_row_pos")


def tier_summary(catalog: DataFrame) -> DataFrame:
    """Per mean-relative price tier (NULL for unpriced products): products and averages."""
    return catalog.groupBy("price_tier").agg(
        F.count(F.lit(1)).alias("products"), F.avg("initial_price").alias("avg_initial_price"),
        F.avg("savings_amount").alias("avg_savings"))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Exact and product-id duplicates among the rows the catalog deduplicates."""
    return profiling.duplicate_counts(catalog_candidates(raw), "product_id", "row_pos")


@dataclass
class CatalogExport:
    catalog_path: str
    csv_path: str
    quarantine_path: str
    savings_path: str


def export_catalog(raw: DataFrame, out_dir: str) -> CatalogExport:
    """Build the catalog and write it out.

    Writes the catalog as Parquet (the table later jobs read) and as headed
    CSV without row positions, the unparsable-price records as a quarantine
    table, and the total savings as a one-row report.
    """
    spark = raw.sparkSession
    paths = CatalogExport(f"{out_dir}/catalog", f"{out_dir}/catalog_csv",
                          f"{out_dir}/quarantine", f"{out_dir}/total_savings")
    clean_catalog(raw, write_kept=True).write.mode("errorifexists").parquet(paths.catalog_path)
    unparsable_prices(raw).write.mode("errorifexists").parquet(paths.quarantine_path)
    written = spark.read.parquet(paths.catalog_path)
    write_csv(written, paths.csv_path)
    total_savings(written).coalesce(1).write.mode("errorifexists").parquet(paths.savings_path)
    return paths


def export_csv_catalog(spark: SparkSession, feed_path: str, out_dir: str) -> CatalogExport:
    """Build the catalog from the feed as headed CSV files and write it out.

    The feed is read with its declared schema and every text as it is: words
    such as ``N/A`` are left for the price quarantine.
    """
    return export_catalog(read_csv(spark, feed_path, SCHEMAS["listings"], missing_tokens=()), out_dir)


# ---------------------------------------------------------------- entry points

def high_rated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records rated 4.0 or better."""
    return high_rated(listings(spark, tables_dir))


def budget_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records priced below the feed's mean initial price."""
    return below_average_price(listings(spark, tables_dir))


def best_deal_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records rated 4.0 or better and discounted 50% or more."""
    return best_deals(listings(spark, tables_dir))


def listings_in_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records with an initial price from 500 to 1500."""
    return in_price_range(listings(spark, tables_dir))


def listing_category_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories numbered by first appearance in the feed."""
    return category_ordinals(listings(spark, tables_dir))


def listings_by_category_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records of the categories picked by ordinal (default picks 1 and 3)."""
    return by_category_ordinals(listings(spark, tables_dir))


def listings_head_and_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first and last five records of the feed."""
    return head_and_tail(listings(spark, tables_dir))


def top_listing_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent categories of the feed."""
    return top_categories(listings(spark, tables_dir))


def approx_listing_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the initial price over the whole feed."""
    return listing_price_quartiles(listings(spark, tables_dir))


def parse_final_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's price text as a number and as its integer truncation."""
    return parsed_prices(listings(spark, tables_dir))


def listings_unparsable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose price text cannot be read: the catalog's quarantine."""
    return unparsable_prices(listings(spark, tables_dir))


def listings_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the feed."""
    return shape(listings(spark, tables_dir))


def listings_column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, position, type and non-missing count of every feed column."""
    return column_info(listings(spark, tables_dir))


def listings_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed columns with missing values, most missing first."""
    return missing_report(listings(spark, tables_dir))


def listings_total_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of missing cells in the feed."""
    return total_missing(listings(spark, tables_dir))


def listings_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric feed columns and the parsed price."""
    return describe_numeric(listings(spark, tables_dir))


def listings_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and product duplicates among the records the catalog deduplicates."""
    return duplicate_report(listings(spark, tables_dir))


def inconsistent_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products whose price ignores the discount, with the repair."""
    return inconsistent_prices(listings(spark, tables_dir))


def catalog_clean_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the catalog job into a fresh folder and return the written catalog."""
    paths = export_catalog(listings(spark, tables_dir), new_run_dir(spark, "catalog_clean_export"))
    return spark.read.parquet(paths.catalog_path)


def catalog_total_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total savings over the cleaned catalog."""
    return total_savings(clean_catalog(listings(spark, tables_dir), write_kept=True))


def repeated_listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed records that repeat an earlier record, with the first row_pos."""
    return repeated_records(listings(spark, tables_dir))


def catalog_price_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, mean price and mean savings per price tier of the catalog."""
    return tier_summary(clean_catalog(listings(spark, tables_dir), write_kept=True))


def seller_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: products, ratings, discounts, savings and luxury products."""
    return seller_summary(clean_catalog(listings(spark, tables_dir), write_kept=True))
