"""Row-level rules implemented as native Spark expressions. Each takes a column name."""
