"""Table sources and sinks: Parquet folders, the store, the Spark catalog and JDBC databases."""

from labmart.sources.database import Database
from labmart.sources.tables import Tables
from labmart.sources.transaction import Transaction

__all__ = [
    "Database",
    "Tables",
    "Transaction",
]
