"""Exact joins, windows and quantiles that keep partitions balanced under data skew."""
