"""Writers: keyed Parquet tables, topic publishing and console output."""
