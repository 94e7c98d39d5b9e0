"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.operators.frames import create_small_df
from labmart.operators.lineage import materialize
from tests.support import get_data_dir

DOCUMENTS = "doc_id long, text string, lang string, source string"

# Names of the operators' intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "address attached_by cell chain copy covered document draw flags lines occurrences prediction"
    " quota row salt stays_once stratum a.b"
).split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds have almost no overlap."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the word at each of the given positions with a new word."""
    to_replace = set(positions)
    return " ".join(
        f"new{tag}x{n}" if n in to_replace else w for n, w in enumerate(text.split(" "))
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame backed by a few files, padding omitted columns with nulls."""
    padded = [(*row, None, None, None)[:4] for row in rows]
    return materialize(create_small_df(spark, padded, DOCUMENTS).coalesce(3), "test")


def with_conflicting_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def keeps_clashing_columns(rows: DataFrame) -> bool:
    table = rows.toArrow()
    has_unique_names = len(set(table.column_names)) == table.num_columns
    return has_unique_names and all(
        set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(Path(get_data_dir(scale)) / f"{name}.parquet")


def read_sample_column(name: str, column: str, scale: str = "sf0.01") -> dict:
    """Read one column of a sample table into a dict keyed by the table's ID column."""
    table = read_sample_table(name, scale)
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
