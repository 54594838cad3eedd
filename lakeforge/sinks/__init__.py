"""Writers: files (CSV, Parquet, partitioned Parquet) and warehouse tables."""
