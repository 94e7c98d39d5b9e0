"""End-to-end tests that run each of the five pipeline stages on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from labmart.llm.queries import read_table
from labmart.operators.lineage import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows


def run_pipeline_stages(spark, documents, data_dir: str) -> list:
    results = [documents]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    return results


def test_each_stage_transforms_sample_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    *stage_dfs, mixed_df, tokens_df = run_pipeline_stages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    _, quality_filtered, deduplicated, decontaminated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = read_sample_column("labels", "quality")
    confusion_matrix = Counter(
        (label, doc_id in quality_filtered) for doc_id, label in labels.items()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    assert (
        deduplicated.keys()
        == set(brute_force.connected_components(quality_filtered, 5, "0.8").values())
        < quality_filtered.keys()
    )
    benchmark_items = read_sample_column("benchmark", "text").values()
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in benchmark_items)
    }
    assert set() < contaminated_ids <= deduplicated.keys() - decontaminated.keys()
    assert len(deduplicated) - len(decontaminated) < 1.2 * len(contaminated_ids)

    copy_counts = Counter(collect_sorted_rows(mixed_df, "doc_id", "text"))
    assert copy_counts.keys() < decontaminated.items() and set(
        copy_counts.values()
    ) == {1, 2}
    assert collect_sorted_rows(tokens_df, "doc_id") == collect_sorted_rows(
        mixed_df, "doc_id"
    )


def test_all_stages_handle_edge_case_rows(spark):
    texts = read_sample_column("documents", "text", "sf0.001")
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (500, None),
        (501, ""),
        (None, " ".join(texts.values())),
        (502, generate_text(0, 9)),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "size", "copies", "item_id"
    )
    *stage_dfs, mixed_df, tokens_df = run_pipeline_stages(
        spark, documents, get_data_dir("sf0.001")
    )
    assert all(map(keeps_clashing_columns, [*stage_dfs, mixed_df]))
    assert tokens_df.count() == mixed_df.count() > 100


def test_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, get_data_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
