from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from afterward.llm.job import FUNNEL_TABLE, run_stages
from afterward.sources.store import Store
from tests.comparison import collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int32()}
)


def write_tables(
    data_dir: Path, texts: list[str | None], blocked_ids: list[int]
) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    block(data_dir, blocked_ids)
    return str(data_dir)


def block(data_dir: Path, doc_ids: list[int]) -> None:
    pq.write_table(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())}),
        data_dir / "blocked.parquet",
    )


def drop_blocked(spark, docs, data_dir):
    return docs.join(
        spark.read.parquet(f"{data_dir}/blocked.parquet"), "doc_id", "left_anti"
    )


def count_words(spark, docs, data_dir):
    return docs.selectExpr("doc_id", "array_size(split(text, ' ')) AS n_tokens")


def stop(spark, docs, data_dir):
    raise InterruptedError


STAGES = [("allowed", drop_blocked), ("words", count_words)]


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path, ["a b", "c", None, "d e f"], blocked_ids=[1])
    with pytest.raises(InterruptedError):
        run_stages(
            store, [("allowed", drop_blocked), ("words", stop)], data_dir, ["blocked"]
        )
    reopened = Store(spark, store.root)
    assert reopened.tables == ["allowed"]
    funnel = run_stages(
        reopened, [("allowed", stop), ("words", count_words)], data_dir, ["blocked"]
    )
    assert collect_rows(funnel) == [
        (0, "documents", 4, 9, None),
        (1, "allowed", 3, 8, None),
        (2, "words", 3, None, 5),
    ]


def test_run_restarts_when_side_table_or_stages_change(store, tmp_path):
    data_dir = write_tables(tmp_path, ["a b", "c", "d e f"], blocked_ids=[])
    run_stages(store, STAGES, data_dir, ["blocked"])
    block(tmp_path, [0, 2])
    run_stages(store, STAGES, data_dir, ["blocked"])
    assert collect_rows(store.read("words")) == [(1, 1)]
    assert collect_rows(run_stages(store, STAGES[1:], data_dir, ["blocked"]))[-1] == (
        1,
        "words",
        3,
        None,
        6,
    )


def test_empty_corpus_produces_zero_funnel_counts(store, tmp_path):
    funnel = run_stages(store, STAGES, write_tables(tmp_path, [], blocked_ids=[]))
    assert collect_rows(funnel) == [
        (0, "documents", 0, 0, None),
        (1, "allowed", 0, 0, None),
        (2, "words", 0, None, 0),
    ]


@pytest.mark.parametrize("name", ["allowed", "documents", FUNNEL_TABLE])
def test_rejects_duplicate_or_reserved_stage_name(store, tmp_path, name):
    with pytest.raises(ValueError, match="distinct names"):
        run_stages(store, [*STAGES, (name, stop)], str(tmp_path))


@pytest.mark.slow
def test_cli_writes_tokens_for_documents_passing_all_filters(
    spark, corpus_dir, tmp_path, capsys
):
    corpus_pipeline.main(["--input", corpus_dir, "--output", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    funnel = store.read(FUNNEL_TABLE).collect()
    tokens = store.read("byte_level_bpe").collect()
    retained_docs = store.read("benchmark_decontamination").collect()
    assert [row.stage for row in funnel] == ["documents", *dict(corpus_pipeline.STAGES)]
    assert funnel[0].n_documents > funnel[-1].n_documents == len(retained_docs) > 0
    assert {row.doc_id for row in tokens} == {row.doc_id for row in retained_docs}
    assert funnel[-1].n_tokens == sum(len(row.token_ids) for row in tokens)
    assert store.folders("byte_level_bpe")[0] in capsys.readouterr().out
