"""Reading and writing: feed tables, landing files, layered Parquet tables."""
