"""Parquet storage on the cluster's file system, with idempotent writes so jobs can be rerun."""
