"""ledgerwatch: transaction monitoring and fraud screening on Spark.

The library reads keyed JSON logs (transactions and an account changelog),
decodes and validates their payloads, keeps account risk profiles current,
joins each transaction to the profile in force, flags suspicious ones and
computes monitoring metrics, in batch and as Structured Streaming jobs.
"""

__all__ = ["session", "schemas"]
