"""caddie: retail sales analytics on Apache Spark.

The library turns flat grocery sales exports into a star schema and answers
revenue and market-basket questions over it, entirely with Spark DataFrame
operations so that every step partitions and shuffles across a cluster:

* ``caddie.sources``   - reading tables, parsing exported CSV lines, versioned Parquet tables
* ``caddie.functions`` - column expressions: sales ids, exact percentages, calendar parts
* ``caddie.operators`` - staging, surrogate keys, star schema, quality checks, revenue, baskets
* ``caddie.plans``     - whole jobs over a data folder (one function per published query)
* ``caddie.streaming`` - Structured Streaming ingestion, staging and running totals
"""

__version__ = "0.1.0"
