"""WARC (ISO 28500) web archive support: a Spark data source and page archiving with payload deduplication."""
