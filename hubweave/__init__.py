"""Incremental master-data integration on Spark.

Loads two source systems into a hub of customers, products, servers, domains and their
relationships, and provides reporting, auditing, record matching, export and restore for that hub.
"""

__version__ = "0.1.0"
