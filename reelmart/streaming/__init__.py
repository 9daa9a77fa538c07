"""Structured Streaming jobs: incremental dump import, rating facts, type counts.

Each job runs as a streaming query with a checkpoint folder, so a stopped
query resumes where it left off; outputs go to file sinks (exactly once) or
to per-batch snapshots read back as the latest value per key.
"""
