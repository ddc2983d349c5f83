"""Readers of landed extracts and the keyed Parquet table store."""

from tallyhouse.sources.extracts import CatalogFeeds, OrderExtracts, read_extract
from tallyhouse.sources.store import KeyedTable

__all__ = ["CatalogFeeds", "KeyedTable", "OrderExtracts", "read_extract"]
