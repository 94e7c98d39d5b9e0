"""Edit-distance similarity join that avoids a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmart.functions.numbers import floor_div


def join_by_edit_distance(
    texts: DataFrame, words: DataFrame, max_edits: int
) -> DataFrame:
    """Join each ``text`` to every ``word`` within ``max_edits`` edits and add a ``distance`` column.

    If a word is split into ``max_edits + 1`` segments, at least one segment is unchanged by the
    edits and shifted by at most ``max_edits`` positions (Li, Deng, Wang and Feng, "Pass-Join",
    VLDB 2011). An equi-join on segments therefore finds all matches. The result is not
    deduplicated: a pair appears once per matching segment.
    """
    num_segments = max_edits + 1
    segment_index = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offset = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    start = floor_div(F.col("_length") * F.col("_part"), num_segments)
    end = floor_div(F.col("_length") * (F.col("_part") + 1), num_segments)

    def extract_segment(col_name: str, shift: Column) -> Column:
        return F.col(col_name).substr(
            (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    index_df = (
        words.withColumn("_length", F.length("word"))
        .withColumn("_part", segment_index)
        .withColumn("_segment", extract_segment("word", F.lit(0)))
    )
    shift = F.col("_shift")
    probe_df = (
        texts.withColumn("_length", offset)
        .withColumn("_length", F.col("_length") + F.length("text"))
        .withColumn("_part", segment_index)
        .withColumn("_shift", offset)
        .filter(
            (F.col("_length") >= 0)
            & (start + shift >= 0)
            & (end + shift <= F.length("text"))
        )
        .withColumn("_segment", extract_segment("text", shift))
    )
    return (
        probe_df.join(index_df, ["_length", "_part", "_segment"])
        .drop("_length", "_part", "_shift", "_segment")
        .withColumn("distance", F.levenshtein("text", "word"))
        .filter(F.col("distance") <= max_edits)
    )
