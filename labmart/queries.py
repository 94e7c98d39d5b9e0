"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from labmart import (
    analytics,
    imports,
    ingest,
    maintenance,
    models,
    monitoring,
    plans,
    privacy,
    quality,
    rules,
    streaming,
    warehouse,
)

_QUERY_PACKAGES = (
    plans,
    rules,
    ingest,
    imports,
    maintenance,
    warehouse,
    quality,
    privacy,
    analytics,
    models,
    monitoring,
    streaming,
)

QUERIES = {
    name: getattr(package, name)
    for package in _QUERY_PACKAGES
    for name in package.__all__
}
