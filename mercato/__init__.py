"""mercato: retail analytics jobs on Spark.

Profiling, cleaning and deduplicating a scraped product feed; validating and
changing a four-table shop database in all-or-nothing batches; reporting on a
denormalized sales-line table; and streaming versions of the incremental jobs.

Every job is a plain function over DataFrames. Modules:

- ``mercato.sources``: declared table schemas, CSV input/output, date-clustered layouts.
- ``mercato.functions``: column expressions (missing values, price text, text normal forms).
- ``mercato.operators``: reusable DataFrame operators (profiling, cleaning, constraints,
  ordered indexing, exact quantiles, batch resolution).
- ``mercato.plans``: the jobs, each taking ``(spark, tables_dir)`` and returning a DataFrame.
- ``mercato.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
