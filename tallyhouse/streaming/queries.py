"""Streaming loads drained over the landed tables under one root.

Each function streams the landed files into a fresh work folder under the
shared work folder, waits until everything available has been applied, and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import catalog
from tallyhouse.plans.marketplaces import WB
from tallyhouse.session import new_run_dir
