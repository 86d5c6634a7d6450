"""Writers: partitioned JSON, per-record documents, Parquet append, tables."""
