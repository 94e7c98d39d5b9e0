"""Test warehouse refreshes, incremental loads and validation checks."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from labmart.schemas import WAREHOUSE_TABLES
from labmart.sources import Tables
from labmart.warehouse import deficiency_frequency, extract_operational_tables, star
from labmart.warehouse.extract import SchemaMismatchError
from tests.support import collect_sorted_rows


def resolve_surrogate_keys(tables: Tables) -> dict[str, list[tuple]]:
    """Return each star schema table with surrogate keys replaced by the rows they reference."""
    rows_by_table = {}
    for table in WAREHOUSE_TABLES:
        df = tables.read(table.name)
        for foreign_key in table.links:
            df = df.join(tables.read(foreign_key.parent), foreign_key.name, "left")
        rows_by_table[table.name] = collect_sorted_rows(
            df, *(c for c in df.columns if not c.endswith("_key"))
        )
    return rows_by_table


@pytest.mark.parametrize(
    ("age", "complaint"), [({}, "missing"), ({"age": [41.0]}, "double")]
)
def test_extraction_rejects_source_schema_mismatch(spark, folder_of, age, complaint):
    data_dir = folder_of()
    string_columns = {column: ["x"] for column in ("id", "pseudonym", "sex", "segment")}
    pq.write_table(pa.table(string_columns | age), f"{data_dir}/patients.parquet")
    with pytest.raises(
        SchemaMismatchError, match=f"age should be smallint, but is {complaint}"
    ):
        extract_operational_tables(spark, data_dir)
