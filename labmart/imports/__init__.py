"""Bulk imports from other systems: validate JSON lines against store constraints and load them."""

from labmart.imports.checks import (
    check_allowed_values,
    check_foreign_keys,
    check_import_types,
    check_required_values,
    check_unique_keys,
)
from labmart.imports.loading import import_operational_rows
from labmart.imports.single_table import (
    append_reports_with_defaults,
    conform_imported_results,
    insert_patients_if_absent,
)

__all__ = [
    "append_reports_with_defaults",
    "check_allowed_values",
    "check_foreign_keys",
    "check_import_types",
    "check_required_values",
    "check_unique_keys",
    "conform_imported_results",
    "import_operational_rows",
    "insert_patients_if_absent",
]
