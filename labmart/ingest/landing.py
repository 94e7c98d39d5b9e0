"""Load daily folders of raw JSON submissions into the typed landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.functions.dates import utc_date
from labmart.schemas import LANDED_SUBMISSIONS, SUBMISSIONS, UNREADABLE_LINES
from labmart.sources import Store, Tables, Transaction
from labmart.sources.feeds import FILE_FEED_OPTIONS, commit_batches

LOADED_FILES_TABLE = "loaded_landing_files"


def write_to_landing(tx: Transaction, submissions: DataFrame) -> None:
    """Append typed submissions as delivered, duplicates included, under their UTC receipt date."""
    landing_date = utc_date(F.col("received_at")).alias("landing_date")
    tx.append(
        LANDED_SUBMISSIONS, submissions.select(*SUBMISSIONS.columns, landing_date)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``value`` into a typed ``submission``, or a ``bad_line`` if malformed."""
    parsed_json = F.from_json(
        "value",
        f"{SUBMISSIONS.ddl}, _error string",
        {"columnNameOfCorruptRecord": "_error"},
    )
    record = F.col("_record")
    is_valid = (
        record["_error"].isNull()
        & record["submission_id"].isNotNull()
        & record["received_at"].isNotNull()
    )
    return (
        lines.withColumn("_record", parsed_json)
        .withColumn("submission", F.when(is_valid, record))
        .withColumn("bad_line", F.when(~is_valid, F.col("value")))
        .drop("_record", "value")
    )


def build_landing_rows(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rows for each table: deduplicated submissions, bad lines and per-file counts."""
    is_bad = F.col("bad_line").isNotNull()
    submissions = (
        parsed_df.filter(~is_bad)
        .select("submission.*", "landing_date")
        .groupBy(*SUBMISSIONS.columns)
        .agg(F.min("landing_date").alias("landing_date"))
    )
    file_counts = parsed_df.groupBy("landing_date", "file").agg(
        F.count("*").alias("lines"), F.count_if(is_bad).alias("bad_lines")
    )
    bad_lines = parsed_df.filter(is_bad).drop("submission")
    return {
        LANDED_SUBMISSIONS: submissions,
        UNREADABLE_LINES: bad_lines,
        LOADED_FILES_TABLE: file_counts,
    }


def landing_loader(store: Store, folder: str) -> DataStreamWriter:
    """Build a stream that loads each JSON file in ``folder/landing_date=<day>`` exactly once."""
    parsed_df = parse_lines(
        store.spark.readStream.schema("value string, landing_date date")
        .options(**FILE_FEED_OPTIONS)
        .text(folder)
        .withColumn("file", F.col("_metadata.file_path"))
    )
    with store.transaction() as tx:
        for table, rows in build_landing_rows(parsed_df).items():
            tx.create(table, like=rows)

    def load_batch(tx: Transaction, batch: DataFrame) -> None:
        rows_by_table = build_landing_rows(tx.stage(batch))
        tx.write(
            append=rows_by_table
            | {
                LANDED_SUBMISSIONS: tx.unseen(
                    LANDED_SUBMISSIONS,
                    rows_by_table[LANDED_SUBMISSIONS],
                    "submission_id",
                )
            }
        )

    return commit_batches(store, "landing", parsed_df, load_batch)


def summarize_landing(tables: Tables) -> DataFrame:
    """Return control totals per daily folder so that senders can reconcile their deliveries."""
    line_totals = (
        tables.read(LOADED_FILES_TABLE)
        .groupBy("landing_date")
        .agg(F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad_lines"))
    )
    submission_totals = (
        tables.read(LANDED_SUBMISSIONS)
        .select("landing_date", "received_at", F.posexplode_outer("results"))
        .groupBy("landing_date")
        .agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("submissions"),
            F.count("pos").alias("entries"),
            F.sum(F.col("col.value").cast("decimal(18,4)")).alias("value_sum"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return line_totals.join(submission_totals, "landing_date", "left").fillna(0)
