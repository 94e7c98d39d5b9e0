"""Test spaced-seed decontamination against a brute-force search of all alignments."""

from random import Random

import pytest

from labmart.llm import decontamination
from labmart.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_contamination,
)
from labmart.llm.queries import find_benchmark_overlaps
from labmart.operators.frames import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    keeps_clashing_columns,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows

BENCHMARK_TEXT = generate_text(0, 40)


def create_benchmark_df(spark, *texts: str | None):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedFamily(masks=("######",))


@pytest.mark.parametrize(
    "filter_bits", [64, 2**28], ids=["full filter", "sparse filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, nothing_is_small, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng, texts = Random(1), {}
    for doc_id in range(1, 300):
        passage = replace_words(
            BENCHMARK_TEXT, rng.sample(range(40), rng.randrange(14))
        ).split()
        excerpt = passage[rng.randrange(20) :][: rng.randrange(8, 30)]
        texts[doc_id] = " ".join(
            [
                generate_text(doc_id, doc_id % 4),
                *excerpt,
                generate_text(-doc_id, doc_id % 3),
            ]
        )
    result_df = find_contamination(
        create_documents_df(spark, texts.items()),
        create_benchmark_df(spark, "unrelated", BENCHMARK_TEXT),
    )
    covered = {
        row.doc_id: {i for span in row.overlap_spans for i in range(*span)}
        for row in result_df.collect()
    }
    assert covered == {
        n: brute_force.find_overlapping_words(text, BENCHMARK_TEXT)
        for n, text in texts.items()
    }
    assert 100 < sum(map(bool, covered.values())) < 250


def test_detects_overlap_despite_substitutions_and_formatting(spark):
    short_text = generate_text(1, 8)
    chinese_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    item_id_by_text = {
        replace_words(BENCHMARK_TEXT, range(0, 40, 5)): 0,
        "“" + BENCHMARK_TEXT.upper().replace(" ", "”,\n“"): 0,
        f"before {short_text} after": 1,
        f"前{chinese_text}。": 3,
        replace_words(BENCHMARK_TEXT, range(0, 40, 3)): None,
        replace_words(short_text, [7]): None,
        "too short to tell": None,
    }
    items = create_benchmark_df(
        spark,
        BENCHMARK_TEXT,
        short_text,
        "too short to tell",
        chinese_text,
        BENCHMARK_TEXT,
    )
    result_df = find_contamination(
        create_documents_df(spark, enumerate(item_id_by_text)), items
    )
    assert dict(collect_sorted_rows(result_df, "text", "item_id")) == item_id_by_text


def test_flags_quoted_items_in_sample_corpus_without_false_positives(spark):
    items = read_sample_column("benchmark", "text")
    texts = read_sample_column("documents", "text")
    rows = find_benchmark_overlaps(spark, get_data_dir("sf0.01")).collect()
    flagged = {row.doc_id: row.item_id for row in rows if row.contaminated}
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items.values())
    }
    assert len(rows) == len(texts) and set() < exact_match_ids <= flagged.keys()
    assert all(
        brute_force.find_overlapping_words(texts[n], items[item_id])
        for n, item_id in flagged.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(2, 100_000)} {BENCHMARK_TEXT}"
    rows = [
        (1, None),
        (2, ""),
        *[(3, BENCHMARK_TEXT)] * 2,
        (3, "clean"),
        (None, long_text),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "item_id", "contaminated"
    )
    items = create_benchmark_df(spark, None, "", BENCHMARK_TEXT)
    result_df = find_contamination(documents, items)
    assert keeps_clashing_columns(result_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "overlap_words", "overlap_spans.start"
    ) == [
        (1, False, 0, []),
        (2, False, 0, []),
        (3, False, 0, []),
        *[(3, True, 40, [0])] * 2,
        (None, True, 40, [100_000]),
    ]
    clean_df = drop_contaminated(documents, items)
    assert clean_df.columns == documents.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_TEXT)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            create_benchmark_df(spark),
        ).count()
        == 1
    )
