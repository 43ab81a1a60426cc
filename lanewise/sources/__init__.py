"""Readers and writers for the catalog, its database, manifests, report files and the jobs' stored tables."""
