"""Multi-stage pipelines for store setup, SQL serving and daily processing."""

from labmart.plans.daily import daily_store_cycle
from labmart.plans.serving import ingest_concurrently, serve_sql_catalog
from labmart.plans.setup import bootstrap_platform, create_store_tables, seed_store
from labmart.plans.uploads import ingest_uploaded_documents

__all__ = [
    "bootstrap_platform",
    "create_store_tables",
    "daily_store_cycle",
    "ingest_concurrently",
    "ingest_uploaded_documents",
    "seed_store",
    "serve_sql_catalog",
]
