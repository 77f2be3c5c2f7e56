"""Warehouse batch jobs: replication, loading, cleaning, mart builds, partitioning and publishing."""
