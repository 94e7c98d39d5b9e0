"""Initial load of a store from external tables."""

from labmart.schemas import OPERATIONAL_TABLES
from labmart.session import map_concurrently
from labmart.sources.database import Database
from labmart.sources.store import Store
from labmart.sources.tables import Tables

MIN_LOAD_PARTITIONS = 16


def load_tables(
    store: Store, source: Tables | Database, min_parts: int = MIN_LOAD_PARTITIONS
) -> None:
    """Copy the store's missing operational tables from ``source`` as is, without validation.

    Patients, reports and results get ``min_parts`` hash partitions, or more if they are large.
    """
    with store.transaction() as tx:
        missing_tables = [
            table.name for table in OPERATIONAL_TABLES if not tx.has(table.name)
        ]
        # Files are safe to scan twice, whereas a database may change between scans.
        is_file_source = isinstance(source, Tables)

        def load_table(name: str) -> None:
            tx.replace(
                name, source.read(name), min_parts=min_parts, spread=is_file_source
            )

        map_concurrently(tx.spark, load_table, missing_tables)
