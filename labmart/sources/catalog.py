"""Register the store's two layers as Spark catalog namespaces, for SQL and BI tools.

Each table is exposed as a persistent view over its committed folders. Unlike an external table, a
view can be repointed in one statement, and sessions do not cache its file listing.
"""

import re
from collections.abc import Collection

from labmart import files
from labmart.schemas import OPERATIONAL_TABLES, WAREHOUSE_TABLES, Table
from labmart.sources.tables import Tables

LAYERS = {"oltp": OPERATIONAL_TABLES, "warehouse": WAREHOUSE_TABLES}
LAYER_COMMENTS = {
    "oltp": "Rules, patients and scored analyses as they were ingested",
    "warehouse": "Dimensions and facts for population analytics",
}

DEFICIENCY_VIEW = "vw_deficiency_frequency"

# With only one row per biomarker, use a single partition to avoid sampling for a distributed sort.
DEFICIENCY_FREQUENCY_SQL = """
    SELECT /*+ REPARTITION(1) */ name AS biomarker, category, measurements, below_optimal,
        CAST(round(CAST(below_optimal AS decimal(18,0)) * 100 / measurements, 1) AS decimal(4,1))
            AS pct_below_optimal,
        red_flags
    FROM (
        SELECT biomarker_key, count(*) AS measurements, sum(is_below_optimal) AS below_optimal,
            sum(is_red_flag) AS red_flags
        FROM {fact}
        GROUP BY biomarker_key
    )
    JOIN {biomarkers} USING (biomarker_key)
    ORDER BY pct_below_optimal DESC, biomarker
"""


def register_in_catalog(
    tables: Tables, root: str, prefix: str, table_names: Collection[str]
) -> None:
    """Point the named tables' views at ``tables``, creating any missing namespaces and views."""
    spark = tables.spark
    for layer, layer_tables in LAYERS.items():
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{prefix}{layer}`"
            f" COMMENT {_quote_sql_string(LAYER_COMMENTS[layer])}"
            f" LOCATION {_quote_sql_string(f'{root}/namespaces/{layer}')}"
        )
        for table in (table for table in layer_tables if table.name in table_names):
            view_name = f"`{prefix}{layer}`.{table.name}"
            query = _build_table_query(table, tables, root)
            if spark.catalog.tableExists(view_name):
                spark.sql(f"ALTER VIEW {view_name} AS {query}")
            else:
                comment = _quote_sql_string(table.comment)
                spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {view_name} COMMENT {comment} AS {query}"
                )
    warehouse = f"`{prefix}warehouse`"
    if not spark.catalog.tableExists(f"{warehouse}.{DEFICIENCY_VIEW}"):
        query = DEFICIENCY_FREQUENCY_SQL.format(
            fact=f"{warehouse}.fact_biomarker_measurement",
            biomarkers=f"{warehouse}.dim_biomarker",
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {warehouse}.{DEFICIENCY_VIEW}"
            f" COMMENT 'How often each biomarker is below its optimal band' AS {query}"
        )


def _build_table_query(table: Table, tables: Tables, root: str) -> str:
    def build_select(value_template: str) -> str:
        cast_template = "CAST(" + value_template + " AS {0.spark_type}) AS `{0.name}`"
        return f"SELECT {', '.join(map(cast_template.format, table.fields))}"

    table_dir = f"{root}/tables/{table.name}/"
    paths = tables.paths.get(table.name, [])
    relative_paths = [
        path.removeprefix(table_dir) for path in paths if path.startswith(table_dir)
    ]
    patterns = [
        _escape_path(files.qualify_path(tables.spark, p))
        for p in paths
        if not p.startswith(table_dir)
    ]
    if relative_paths:
        patterns.append(_escape_path(table_dir) + "{" + ",".join(relative_paths) + "}")
    scans = [
        f"{build_select('`{0.name}`')} FROM parquet.`{pattern}`" for pattern in patterns
    ]
    return " UNION ALL ".join(scans) or f"{build_select('NULL')} WHERE false"


def _escape_path(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path).replace("`", "``")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
