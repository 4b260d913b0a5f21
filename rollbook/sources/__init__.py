"""Raw data sources: CSV exports, the student information system database and landed Parquet."""
