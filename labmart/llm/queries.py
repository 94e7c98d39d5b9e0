"""Entry points for the corpus operators, each taking a SparkSession and a table directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.llm.chosen_path import ChosenPathConfig
from labmart.llm.decontamination import find_contamination
from labmart.llm.language import fit_language_model
from labmart.llm.mixing import cyclic_weights, mix_sources, word_count
from labmart.llm.near_duplicates import find_near_duplicates
from labmart.llm.neighbours import build_index
from labmart.llm.personal_data import find_personal_data
from labmart.llm.quality import QualityModel, fit_quality_model
from labmart.llm.repeated_lines import remove_repeated_lines
from labmart.llm.sharding import read_shards, shard_documents
from labmart.llm.token_files import read_token_files, write_token_files
from labmart.operators.lineage import materialize
from labmart.session import SKEW_SETTINGS, apply_defaults, new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
MIN_QUALITY = 0.3
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
QUERY_EVERY, NEAREST = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark, SKEW_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a mix of 150% of the corpus (2 copies at most)."""
    documents = read_table(spark, data_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return build_training_mix(materialize(sizes, "sizes"), F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def build_training_mix(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Build the training mix, cycling the weights 3, 1, 2 over the sources in name order."""
    return mix_sources(
        documents, cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES, size
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_quality_model(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_true(_fold_id(5) == 0).alias("held_out"), "score", predicted
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` on the 80% training split."""
    train_labels = labels.filter(_fold_id(5) != 0).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(documents, train_labels)


def export_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB and read back their shard assignments."""
    folder = new_scratch_path(spark, "shards")
    shard_documents(read_table(spark, data_dir, "documents")).write(folder)
    return read_shards(spark, folder).select(
        "doc_id", "n_bytes", "shard", "local_depth"
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the spans that overlap the benchmark."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "contaminated",
        "overlap_words",
        _format_span_offsets("overlap_spans"),
        "item_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        "removed_lines",
        _format_span_offsets("removed_spans"),
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's offset and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def export_tokens(
    documents: DataFrame, folder: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files, by default to scratch space with a tokenizer in ``$TOKENIZER_DIR``."""
    spark = documents.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, folder, tokenizer_path, END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings, new_scratch_path(spark, "vector-index"))
    return index.search(embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEAREST)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(documents.filter(_fold_id(4) != 2)).identify(
        documents
    )
    held_out = is_true(_fold_id(4) == 2).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def find_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with 85% three-word shingle similarity."""
    config = ChosenPathConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_span_offsets(spans_col: str) -> Column:
    return _format_spans(spans_col, "start", "end").alias(spans_col)


def _format_spans(spans: Column | str, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
