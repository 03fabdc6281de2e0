"""spendlake: an expense-claims lake on Spark.

Raw roster and expense snapshots are typed and deduplicated into Silver,
checked by rule suites, modelled as a star schema (Gold) and summarised by
reporting views. Every step is a lazy DataFrame -> DataFrame operator, so
Catalyst plans whole jobs and the same code runs on a laptop or a cluster.
"""

__all__ = ["schemas"]
