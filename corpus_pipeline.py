"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.llm import queries
from labmart.llm.decontamination import drop_contaminated
from labmart.llm.frames import get_unused_column_name
from labmart.llm.mixing import explode_copies
from labmart.llm.near_duplicates import drop_near_duplicates
from labmart.operators.lineage import materialize

# Config key for the token output directory, which must be new. Defaults to scratch space.
TOKEN_OUTPUT_CONF_KEY = "spark.labmart.corpus.output"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest-neighbour quality score is below the minimum."""
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    score_col = get_unused_column_name(docs, "score")
    return (
        model.score(docs, score_col)
        .filter(F.col(score_col) >= queries.MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap the benchmark."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that every source meets its target weight."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return explode_copies(queries.build_training_mix(packed)).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return each row's position and checksum."""
    return queries.export_tokens(docs, spark.conf.get(TOKEN_OUTPUT_CONF_KEY, None))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
