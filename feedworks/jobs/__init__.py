"""Runnable jobs: each takes a session and a folder of Parquet input tables."""
