"""Export readers (CSV and Parquet) and the versioned Parquet warehouse store."""
