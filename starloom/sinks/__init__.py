"""Writers: Parquet (plain, partitioned, bucketed, range-sorted), fully quoted CSV, JDBC."""
