"""paylake: a PySpark lakehouse for card-transaction data.

Raw transaction files land as headered CSV batches.  paylake ingests them into a
bronze table with lineage, types, converts and standardises the fields into a
silver table, quarantines records that fail declarative data-quality rules (with
the reasons), and builds merchant-day and daily KPI gold tables plus a family of
reports, profiles, incremental and streaming jobs over the same layers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst can prune, push down and fuse the whole plan.
"""

__version__ = "0.1.0"
