"""Joins, ranking, list aggregation and graph algorithms that stay parallel under data skew."""
