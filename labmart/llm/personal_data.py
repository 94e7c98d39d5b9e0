"""PII detection with weak supervision, using only built-in DataFrame functions.

Detectors propose candidate spans. Spans that match a base pattern and pass its validation are
marked ``certain``. Regex, gazetteer and context labelers vote on all spans.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus and
trains a span classifier, which then scores the uncertain spans. Only the spans and a short context
window around them are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.llm.findings import join_findings
from labmart.llm.frames import document_key
from labmart.llm.labelers import (
    DETECTORS,
    PII_TYPES,
    Gazetteer,
    is_valid_match,
    build_labeler_votes,
    extract_words,
)
from labmart.llm.weak_supervision import fit_span_classifier, hash_features
from labmart.operators.lineage import materialize

CONTEXT_CHARACTERS = 40
MIN_NUMBER_LENGTH = 13


def find_personal_data(
    documents: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    min_probability: float = 0.7,
) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII detected in the full ``text`` of each row.

    Each span has a ``kind``, ``start`` and ``end`` offsets (zero-based code points, end
    exclusive), a ``base`` flag and a ``probability``. Spans are sorted by start offset, then by
    the order of ``PII_TYPES``.

    Base spans are the leftmost non-overlapping matches, per kind, of email addresses, IPv4
    addresses with octets up to 255, 14 to 19 digit numbers that pass the Luhn check, and phone
    numbers with a plus sign and 10 to 15 digits. They are always included, and base spans of
    different kinds may overlap. Other spans are included if they score at least
    ``min_probability`` and do not overlap a base span.

    Null or empty text has no spans. All input rows are returned, and duplicate rows get the same
    spans, even when IDs are null or shared. Empty input returns an empty result.
    """
    labeler_votes = build_labeler_votes(gazetteer)
    votes = [
        F.coalesce(vote.cast("int") * 2 - 1, F.lit(0))
        for vote in labeler_votes.values()
    ]
    candidates = materialize(
        _find_candidate_spans(documents).select(
            "document",
            "kind",
            "start",
            "end",
            "certain",
            F.array(*votes).alias("votes"),
            _span_features().alias("features"),
        ),
        "candidate-spans",
    )
    classifier = fit_span_classifier(candidates, len(labeler_votes))
    probability = F.when(F.col("certain"), 1.0).otherwise(classifier.probability())
    span = F.struct(
        "kind", "start", "end", F.col("certain").alias("base"), "probability"
    )
    kind_order = F.array_position(F.lit(list(PII_TYPES)), F.col("kind"))
    sortable_span = F.struct("start", kind_order, span.alias("span"))
    spans_by_document = (
        candidates.withColumn("probability", probability)
        .filter(F.col("certain") | (F.col("probability") >= min_probability))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    annotated_df = join_findings(
        documents, materialize(spans_by_document, "personal-spans")
    )
    return annotated_df.withColumn("spans", F.coalesce("spans", F.array()))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``<email>``. Null text returns null."""

    def merge_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substr(
            text, acc["reached"] + 1, span["start"] - acc["reached"]
        )
        appended_text = F.concat(
            acc["text"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        redacted_text = F.when(
            span["start"] >= acc["reached"], appended_text
        ).otherwise(acc["text"])
        offset = F.greatest(acc["reached"], span["end"])
        return F.struct(redacted_text.alias("text"), offset.alias("reached"))

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["reached"] + 1))

    initial_value = F.struct(F.lit("").alias("text"), F.lit(0).alias("reached"))
    return F.aggregate(spans, initial_value, merge_span, append_remaining_text)


def _find_candidate_spans(documents: DataFrame) -> DataFrame:
    """Return matches with their offsets, excluding uncertain matches that overlap a base span."""
    detector_window = Window.partitionBy("document", "finder").orderBy("number")
    asc_window = Window.partitionBy("document").orderBy("start")
    desc_window = Window.partitionBy("document").orderBy(F.desc("start"))
    is_certain = F.col("certain")
    overlaps_base = is_true(
        F.max(F.when(is_certain, F.col("end"))).over(asc_window) > F.col("start")
    )
    overlaps_base |= is_true(
        F.min(F.when(is_certain, F.col("start"))).over(desc_window) < F.col("end")
    )
    return (
        _extract_matches(documents)
        .distinct()
        .repartition("document")
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(detector_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter((F.col("finder") != "card") | (F.length("value") >= MIN_NUMBER_LENGTH))
        .withColumn("certain", is_true(is_valid_match()))
        .withColumn("touches_base", overlaps_base)
        .filter(is_certain | ~F.col("touches_base"))
    )


def _extract_matches(documents: DataFrame) -> DataFrame:
    """Return one row per match with its index (``number``), context and preceding ``gap`` length."""

    def run_detector(name: str) -> Column:
        detector = DETECTORS[name]
        matches = F.struct(
            F.lit(name).alias("finder"),
            F.lit(detector.kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(detector.pattern), 0).alias("values"),
        )
        return F.when(F.col("text").rlike(detector.hint), matches)

    def add_context(value: Column, index: Column) -> Column:
        gaps = F.col("gaps")
        context_length = F.lit(CONTEXT_CHARACTERS)
        return F.struct(
            index.alias("number"),
            value.alias("value"),
            F.length(gaps[index]).alias("gap"),
            F.right(gaps[index], context_length).alias("before"),
            F.left(gaps[index + 1], context_length).alias("after"),
        )

    splits = (
        F.when(F.col("finder") == name, F.split("text", detector.pattern))
        for name, detector in DETECTORS.items()
    )
    non_empty_results = F.filter(
        F.array(*map(run_detector, DETECTORS)),
        lambda result: F.size(result["values"]) > 0,
    )
    return (
        documents.select(document_key().alias("document"), "text")
        .select("document", "text", F.inline(non_empty_results))
        .withColumn("gaps", F.coalesce(*splits))
        .select(
            "document", "finder", "kind", F.inline(F.transform("values", add_context))
        )
    )


def _span_features() -> Column:
    """Build the hashed features used alongside the votes, each crossed with the span's detector."""
    prefix = F.left("value", F.lit(CONTEXT_CHARACTERS))
    shape = prefix
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    features = (
        F.left(shape, F.lit(12)),
        F.least(F.length("value"), F.lit(64)),
        F.get(extract_words(prefix), 0),
        F.try_element_at(extract_words(F.col("before")), F.lit(-1)),
        F.get(extract_words(F.col("after")), 0),
    )
    return hash_features(*(F.struct("finder", feature) for feature in features))
