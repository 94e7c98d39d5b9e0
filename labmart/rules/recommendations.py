"""Default recommendations for seeding a new store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.functions.identifiers import derive_uuid
from labmart.operators.frames import with_defaults
from labmart.schemas import BELOW_OPTIMAL, RECOMMENDATIONS
from labmart.sources import Transaction

# Text templates for default recommendations; %s is the biomarker name.
DESCRIPTION_TEMPLATE = "Targeted supplementation for %s."
PRODUCT_NAME_TEMPLATE = "%s cure"


def build_default_recommendations(thresholds: DataFrame) -> DataFrame:
    """Build one below-optimal ``cure`` recommendation per biomarker, including inactive ones."""
    recommendations = thresholds.select(
        F.col("id").alias("biomarker_id"),
        F.lit("cure").alias("type"),
        F.lit(BELOW_OPTIMAL).alias("condition"),
        F.format_string(DESCRIPTION_TEMPLATE, "name").alias("description"),
        F.format_string(PRODUCT_NAME_TEMPLATE, "name").alias("product_name"),
    )
    row_id = derive_uuid(RECOMMENDATIONS.name, F.col("biomarker_id"))
    return with_defaults(
        recommendations, RECOMMENDATIONS, row_id, F.current_timestamp()
    )


def add_default_recommendations(tx: Transaction) -> None:
    """Insert the defaults only if the table is empty, since existing rows may be manually curated."""
    if tx.read("recommendations").isEmpty():
        tx.append(
            "recommendations",
            build_default_recommendations(tx.read("biomarker_thresholds")),
        )
