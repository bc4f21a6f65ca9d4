"""Where readings come from and where tables go: Parquet tables, CSV landing files,
Kafka topics and JDBC databases."""
