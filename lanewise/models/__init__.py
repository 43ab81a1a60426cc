"""Spark ML models of QC failure, run yield and lane quality."""
