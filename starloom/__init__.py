"""starloom: dimensional ETL and analytics on Spark.

Ingest raw JSON, CSV and gzip-delimited files, clean and type them, build star and
snowflake schemas under append, replace, insert-ignore and upsert load policies, lay
them out as partitioned, bucketed or sorted Parquet, check their quality, keep them
current as files arrive, and answer keyed lookups, star-join queries and reports.

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming APIs so
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
