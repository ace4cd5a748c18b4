"""The order feed (Parquet table or CSV drops) and the versioned Parquet warehouse."""
