"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

Each constant is an independent statement of a job's result over tables
registered under their own names; the tests run it and compare.
"""

# The raw feed with NaN as NULL and a NULL discount as 0.
_FEED = """
feed AS (
  SELECT row_pos, product_id, title, category,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         CASE WHEN isnan(initial_price) THEN NULL ELSE initial_price END AS initial_price,
         coalesce(CASE WHEN isnan(discount) THEN NULL ELSE discount END, 0.0) AS discount,
         final_price, seller_name, seller_information, variations
  FROM listings)"""

# Price text with rupee signs, commas and quotes removed and outer white space trimmed.
_CLEAN_TEXT = ("regexp_replace(replace(replace(replace(final_price, '₹', ''), ',', ''), '\"', ''),"
               " '^\\s+|\\s+$', '', 'g')")
_PRICE_VALUE = (f"CASE WHEN regexp_full_match({_CLEAN_TEXT}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
                f" THEN CAST({_CLEAN_TEXT} AS DOUBLE) END")

# Rows the catalog deduplicates.
_CANDIDATES = f"""
{_FEED},
candidates AS (
  SELECT row_pos, product_id, title, category, rating, initial_price, discount,
         CAST(trunc({_PRICE_VALUE}) AS BIGINT) AS final_price,
         coalesce(seller_name, 'Unknown Seller') AS seller_name,
         coalesce(seller_information, 'Not Available') AS seller_information,
         coalesce(variations, 'No Variations') AS variations
  FROM feed WHERE {_PRICE_VALUE} IS NOT NULL)"""

# ... and the first row per product, which the catalog keeps.
_KEPT = f"""{_CANDIDATES},
kept AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1)"""

_CATALOG = f"""
WITH {_KEPT},
m AS (SELECT avg(initial_price) AS m FROM kept),
tiered AS (
  SELECT kept.*,
         CASE WHEN initial_price IS NULL OR initial_price <= 0 THEN NULL
              WHEN initial_price <= 0.5 * m THEN 'Budget'
              WHEN initial_price <= 1.0 * m THEN 'Mid-Range'
              WHEN initial_price <= 1.5 * m THEN 'Premium'
              ELSE 'Luxury' END AS price_tier
  FROM kept, m),
repaired AS (
  SELECT * REPLACE (
    CASE WHEN discount > 0 AND final_price >= initial_price
         THEN CAST(round_even(initial_price * (1.0 - discount / 100.0), 0) AS BIGINT)
         ELSE final_price END AS final_price)
  FROM tiered),
catalog AS (
  SELECT product_id, title, category, rating, initial_price, discount, final_price,
         seller_name, seller_information, variations, price_tier,
         CAST(final_price AS DOUBLE) AS final_price_numeric,
         CASE WHEN initial_price - CAST(final_price AS DOUBLE) < 0 THEN 0.0
              ELSE initial_price - CAST(final_price AS DOUBLE) END AS savings_amount
  FROM repaired)"""

HIGH_RATED_LISTINGS_SQL = f"""
WITH {_FEED}
SELECT row_pos, title, category, rating, initial_price FROM feed WHERE rating >= 4.0"""

BUDGET_LISTINGS_SQL = f"""
WITH {_FEED}
SELECT row_pos, title, category, initial_price, discount FROM feed
WHERE initial_price < (SELECT avg(initial_price) FROM feed)"""

BEST_DEALS_SQL = f"""
WITH {_FEED}
SELECT row_pos, title, category, rating, initial_price, discount FROM feed
WHERE rating >= 4.0 AND discount >= 50"""

LISTINGS_IN_PRICE_RANGE_SQL = f"""
WITH {_FEED}
SELECT row_pos, title, category, initial_price, discount FROM feed
WHERE initial_price BETWEEN 500 AND 1500"""

CATEGORY_ORDINALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY min(row_pos)) AS INTEGER) AS ordinal, category
FROM listings GROUP BY category"""

LISTINGS_BY_CATEGORY_ORDINALS_SQL = f"""
WITH {_FEED},
ordinals AS ({CATEGORY_ORDINALS_SQL})
SELECT row_pos, title, category, initial_price, discount FROM feed
WHERE EXISTS (SELECT 1 FROM ordinals o
              WHERE o.ordinal IN (1, 3) AND o.category IS NOT DISTINCT FROM feed.category)"""

LISTINGS_HEAD_AND_TAIL_SQL = """
(SELECT 'head' AS side, * FROM listings ORDER BY row_pos LIMIT 5)
UNION ALL
(SELECT 'tail' AS side, * FROM listings ORDER BY row_pos DESC LIMIT 5)"""

TOP_LISTING_CATEGORIES_SQL = """
SELECT category, count(*) AS listing_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM listings WHERE category IS NOT NULL
GROUP BY category ORDER BY listing_count DESC, category LIMIT 10"""

PARSE_FINAL_PRICE_SQL = f"""
SELECT row_pos, {_PRICE_VALUE} AS price_value, CAST(trunc({_PRICE_VALUE}) AS BIGINT) AS price_int
FROM listings"""

UNPARSABLE_PRICES_SQL = f"""
SELECT row_pos, product_id, final_price FROM listings WHERE ({_PRICE_VALUE}) IS NULL"""

LISTINGS_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns FROM listings"""

# The feed's thirteen columns with their types; DOUBLE columns also count NaN as missing.
_LISTING_COLUMNS = [
    ("row_pos", "bigint"), ("product_id", "string"), ("title", "string"),
    ("category", "string"), ("rating", "double"), ("initial_price", "double"),
    ("discount", "double"), ("final_price", "string"), ("seller_name", "string"),
    ("seller_information", "string"), ("variations", "string"), ("videos", "string"),
    ("what_customers_said", "string")]


def _missing(col: str, dtype: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if dtype == "double" else f"({col} IS NULL)"


LISTINGS_COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS ordinal_position, "
    f"'{t}' AS data_type, CAST(count(*) FILTER (WHERE NOT {_missing(c, t)}) AS BIGINT) "
    f"AS non_missing FROM listings"
    for i, (c, t) in enumerate(_LISTING_COLUMNS))

_MISSING_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c, t)}) AS BIGINT) "
    f"AS missing_count, count(*) AS total FROM listings"
    for c, t in _LISTING_COLUMNS)

LISTINGS_MISSING_REPORT_SQL = f"""
WITH counts AS ({_MISSING_COUNTS}),
pct AS (SELECT column_name, missing_count,
               round_even(100.0 * missing_count / total, 2) AS missing_pct
        FROM counts WHERE missing_count > 0)
SELECT column_name, missing_count, missing_pct,
       CAST(row_number() OVER (ORDER BY missing_pct DESC, missing_count DESC, column_name)
            AS INTEGER) AS rank
FROM pct"""

LISTINGS_TOTAL_NULLS_SQL = f"""
SELECT CAST(sum(missing_count) AS BIGINT) AS total_missing FROM ({_MISSING_COUNTS})"""

_NUMERIC = f"""
nums AS (
  SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         CASE WHEN isnan(initial_price) THEN NULL ELSE initial_price END AS initial_price,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
         CAST(CAST(trunc({_PRICE_VALUE}) AS BIGINT) AS DOUBLE) AS final_price
  FROM listings)"""

LISTINGS_DESCRIBE_NUMERIC_SQL = f"""
WITH {_NUMERIC}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_values, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM nums"
    for c in ("rating", "initial_price", "discount", "final_price"))

LISTINGS_DUPLICATE_REPORT_SQL = f"""
WITH {_CANDIDATES}
SELECT count(*) AS rows_before,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_pos) FROM candidates))
         AS exact_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM candidates))
         AS key_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM candidates)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM candidates)) AS removed
FROM candidates"""

INCONSISTENT_LISTING_PRICES_SQL = f"""
WITH {_KEPT}
SELECT product_id, initial_price, discount, final_price,
       CAST(round_even(initial_price * (1.0 - discount / 100.0), 0) AS BIGINT) AS repaired_price,
       CAST(round_even(initial_price * (1.0 - discount / 100.0), 0) AS BIGINT) >= initial_price
         AS still_inconsistent
FROM kept WHERE discount > 0 AND final_price >= initial_price"""

CATALOG_CLEAN_EXPORT_SQL = f"""{_CATALOG}
SELECT * FROM catalog"""

CATALOG_TOTAL_SAVINGS_SQL = f"""{_CATALOG}
SELECT coalesce(sum(savings_amount), 0.0) AS total_savings FROM catalog"""

SELLER_CATALOG_SUMMARY_SQL = f"""{_CATALOG}
SELECT seller_name, count(*) AS products, avg(rating) AS avg_rating, avg(discount) AS avg_discount,
       coalesce(sum(savings_amount), 0.0) AS total_savings,
       count(*) FILTER (WHERE price_tier = 'Luxury') AS luxury_products
FROM catalog GROUP BY seller_name"""

CATALOG_PRICE_TIERS_SQL = f"""{_CATALOG}
SELECT price_tier, count(*) AS products, avg(initial_price) AS avg_initial_price,
       avg(savings_amount) AS avg_savings
FROM catalog GROUP BY price_tier"""

REPEATED_LISTING_RECORDS_SQL = """
SELECT row_pos, first_row_pos FROM (
  SELECT row_pos, min(row_pos) OVER (
      PARTITION BY product_id, title, category, rating, initial_price, discount, final_price,
                   seller_name, seller_information, variations, videos, what_customers_said)
      AS first_row_pos
  FROM listings)
WHERE row_pos > first_row_pos"""

LISTING_PRODUCT_MATCHES_SQL = f"""
WITH RECURSIVE titled AS (
  SELECT product_id, list_sort(list_distinct(list_transform(
           regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS words
  FROM ({CATALOG_CLEAN_EXPORT_SQL}) WHERE product_id IS NOT NULL AND title IS NOT NULL),
sets AS (SELECT words, min(product_id) AS head FROM titled WHERE len(words) > 0 GROUP BY words),
links AS (
  SELECT a.head AS a, b.head AS b
  FROM sets a JOIN sets b ON a.head <> b.head AND 5 * len(a.words) >= 4 * len(b.words) AND 5 * len(b.words) >= 4 * len(a.words)
  WHERE 9 * len(list_intersect(a.words, b.words)) >= 4 * (len(a.words) + len(b.words))),
reached AS (SELECT head AS a, head AS b FROM sets UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
heads AS (SELECT a, min(b) AS group_id FROM reached GROUP BY a),
named AS (SELECT product_id, group_id FROM titled t JOIN sets s ON t.words = s.words JOIN heads h ON s.head = h.a)
SELECT product_id, group_id, group_size FROM (
  SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM named) WHERE group_size > 1"""

LISTING_CUSTOMER_MENTIONS_SQL = """
WITH firsts AS (
  SELECT category, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, product_id,
         CASE WHEN json_valid(what_customers_said) THEN what_customers_said::JSON END AS said
  FROM listings WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1),
named AS (
  SELECT category, rating, product_id, unnest(json_extract(said, '$.mentions[*]')) AS m FROM firsts
  WHERE json_type(said, '$.mentions') = 'ARRAY'),
mentions AS (
  SELECT DISTINCT category, rating, product_id,
         lower(regexp_replace(m ->> '$', '^\\s+|\\s+$', '', 'g')) AS mention
  FROM named WHERE json_type(m) = 'VARCHAR'),
found AS (SELECT * FROM mentions WHERE mention <> ''),
every AS (SELECT category, count(DISTINCT product_id) AS n FROM found GROUP BY category)
SELECT f.category, mention, count(*) AS products, count(*) / any_value(e.n) AS share, avg(rating) AS avg_rating
FROM found f JOIN every e ON f.category IS NOT DISTINCT FROM e.category GROUP BY f.category, mention"""
