"""Reusable DataFrame operators of the warehouse."""

from tallyhouse.operators.asof import asof_join, version_intervals
from tallyhouse.operators.conform import conform
from tallyhouse.operators.latest import insert_if_absent, latest_by_version, latest_per_key
from tallyhouse.operators.ranking import global_rank

__all__ = [
    "asof_join", "conform", "global_rank", "insert_if_absent", "latest_by_version",
    "latest_per_key", "version_intervals",
]
