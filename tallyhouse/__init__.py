"""tallyhouse: a marketplace order warehouse built on Spark.

Raw order, order-line and return extracts of two marketplaces (WB and Ozon) and
landed responses of a product-catalogue service are cleaned into a staging
layer and published as an order-line fact table with status and product
dimensions.  Every table is keyed and versioned: the latest version of a key
wins, and reloading the same data changes nothing.

Layout:
    functions/   column expressions (surrogate keys, strict time parsing, JSON)
    sources/     declared-schema readers and the keyed Parquet table store
    operators/   reusable DataFrame operators (latest-wins, upsert, history)
    plans/       the warehouse jobs and the reports built on them
    streaming/   Structured Streaming versions of the staging and fact loads
"""

from tallyhouse.params import LoadParams

__all__ = ["LoadParams"]
