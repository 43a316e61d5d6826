"""Spark pipelines for ad spend, CRM leads and the data marts that combine them."""

__version__ = "0.1.0"
