"""reachdesk: collections-desk contact analytics on Apache Spark.

The package measures how well a collections team reaches the delinquent
accounts in its daily queues.  It loads queue snapshots and call logs (from
Parquet tables or from decoded spreadsheet cells), checks their quality,
classifies every call by direction, outcome and team, joins calls to the
queues per business day and summarises contacts and promises to pay by
bucket, assigned associate and calling agent.  It also pseudonymises
account numbers and staff names consistently across both inputs.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst plans it and it scales out with the data.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
