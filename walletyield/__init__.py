"""walletyield: daily wallet balances and idle-balance interest on Spark.

The library turns an append-only feed of wallet balance movements and a feed
of annual interest rates into daily closing balances, eligibility flags,
interest bonuses and payout transactions.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so the same
code runs on a laptop session or on a cluster.

Sub-packages:

* ``functions`` - column expressions (event dates, daily rates, ...).
* ``sources``   - table readers, landing-folder listing and JSON feed scans.
* ``sinks``     - Parquet and JDBC writers.
* ``operators`` - the batch transformations (closes, interest, history, ...).
* ``plans``     - end-to-end jobs that read files and write tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from walletyield.policy import InterestPolicy

__all__ = ["InterestPolicy"]
