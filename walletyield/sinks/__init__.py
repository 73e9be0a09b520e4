"""Writers: Parquet tables and JDBC tables."""
