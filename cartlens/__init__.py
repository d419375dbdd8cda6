"""cartlens: shopping-cart analytics on Apache Spark.

The package computes abandonment and revenue KPIs over a cart fact table and
two dimensions (customers, products), loads sheet exports into the fact table
with a replay-safe, insert-only merge, and keeps monthly figures current from a
stream of cart rows. Every job is a lazy DataFrame plan; see README.md.
"""

__all__ = ["schema", "session"]
