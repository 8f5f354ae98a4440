"""innkeep: a Spark-native dimensional warehouse for short-term-rental data.

Raw booking, listing, guest and channel extracts are staged, kept as type-2
history, joined point-in-time into a star schema (one booking fact, one dense
daily occupancy fact, four dimensions), audited with data contracts and
published. Every step is a DataFrame transformation that Catalyst plans.

Layout:

* ``sources``    declared schemas, strict readers, table and JDBC sinks
* ``functions``  column expressions (surrogate keys, date keys, fee split)
* ``operators``  domain-free operators (dedupe, as-of join, type-2 snapshot,
  interval expansion, upsert, data contracts)
* ``plans``      the rental models and reports composed from the operators
* ``streaming``  Structured Streaming jobs over the booking change feed
* ``jobs``       one entry point per published table or report, taking
  ``(spark, source_dir)``
"""

__all__ = ["session"]
