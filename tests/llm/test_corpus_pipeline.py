from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from afterward.llm import queries
from tests.llm.corpora import CLASHING_COLUMNS

QUERIES = [
    queries.line_dedup,
    queries.language_model_scores,
    queries.language_predictions,
    queries.quality_scores,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.packed_tokens,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, corpus_dir, tmp_path, query):
    for table in Path(corpus_dir).iterdir():
        pq.write_table(pq.read_schema(table).empty_table(), tmp_path / table.name)
    result = query(spark, str(tmp_path))
    assert result.columns[0] == "doc_id" and result.collect() == []


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, corpus_dir, tmp_path
):
    sample = pq.read_table(f"{corpus_dir}/documents.parquet")
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    rows = [
        row | {"text": row["text"] and row["text"].replace("\n", " ")}
        for row in sample.to_pylist()
    ]
    low_quality_words, clean_words = (
        " ".join(
            row["text"]
            for row in rows
            if row["doc_id"] and labels.get(row["doc_id"]) == quality
        ).split()[::-1]
        for quality in (0, 1)
    )
    clean_text = " ".join(clean_words[:8_000])
    unique_text = " ".join(clean_words[8_000:8_200])
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    injected_texts = [
        clean_text,
        " ".join(low_quality_words),
        clean_text,
        f"{unique_text}\n{clean_text}",
        f"{clean_text} more",
        f"{benchmark_text} {' '.join(clean_words[8_200:8_250])}",
    ]
    rows += [
        {"doc_id": 5_000 + i, "text": text} for i, text in enumerate(injected_texts)
    ]
    rows = [row | {name: name for name in CLASHING_COLUMNS} for row in rows]
    docs, retained_by_stage = (
        spark.createDataFrame(pa.Table.from_pylist(rows, sample.schema)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == sample.column_names
        assert docs.select(*CLASHING_COLUMNS).distinct().collect() == [CLASHING_COLUMNS]
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        retained_by_stage.append(
            {
                row.doc_id - 5_000: row
                for row in docs.filter("doc_id BETWEEN 5000 AND 5010").collect()
            }
        )
    assert [sorted(retained) for retained in retained_by_stage] == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 5],
        [0, 3],
        [0, 3],
    ]
    assert (
        retained_by_stage[3][0].text,
        retained_by_stage[3][3].text,
        retained_by_stage[3][3].n_chars,
    ) == (clean_text, unique_text, len(unique_text))
    assert all(
        row.decodes_to_text and len(row.token_ids) == row.n_tokens
        for row in docs.collect()
    )
