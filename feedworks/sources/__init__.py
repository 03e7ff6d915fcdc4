"""Readers: CSV folder trees, JSON Lines, ZIP archives of CSV, JDBC tables."""
