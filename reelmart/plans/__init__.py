"""The catalogue's jobs: staging, warehouse, checks, OLAP, statistics, reports."""
