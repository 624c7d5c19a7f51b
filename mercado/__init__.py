"""mercado: batch and streaming sales analytics on Spark DataFrames.

The package turns raw shop relations, an order change log and JSON feed
records into published fact tables (``orders_clean``, ``pedidos``), their
summaries, load checks and a text sales report.  Every transform is a
``Column -> Column`` or ``DataFrame -> DataFrame`` function built from native
Spark expressions, so Catalyst plans it and the same code runs on a laptop or
a cluster.  Only the jobs in :mod:`mercado.plans` and :mod:`mercado.streaming`
trigger actions or write data.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas", "runtime"]
