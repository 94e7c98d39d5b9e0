"""Build, refresh, query and reconcile the star schema."""

from labmart.warehouse.extract import extract_operational_tables
from labmart.warehouse.lookups import lookup_measurements
from labmart.warehouse.reconcile import reconcile_warehouse
from labmart.warehouse.refresh import (
    build_dim_biomarker,
    build_dim_date,
    build_dim_lab,
    build_dim_patient,
    build_fact_analysis,
    build_fact_measurement,
    refresh_warehouse,
)
from labmart.warehouse.views import deficiency_frequency

__all__ = [
    "build_dim_biomarker",
    "build_dim_date",
    "build_dim_lab",
    "build_dim_patient",
    "build_fact_analysis",
    "build_fact_measurement",
    "deficiency_frequency",
    "extract_operational_tables",
    "lookup_measurements",
    "reconcile_warehouse",
    "refresh_warehouse",
]
