"""Behavioural credit risk on Apache Spark.

Transaction messages are ingested into bronze, cleaned into silver, aggregated per account in gold, transformed
into features and stress flags, and used to train, score and monitor probability-of-default (PD) models.
"""

__version__ = "0.1.0"
