from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import CLASHING_COLUMNS, edge_case_documents, random_text


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Copy the smallest sample tables with offset ids, adding edge-case rows and columns with conflicting names."""
    output_dir = tmp_path_factory.mktemp("corpus")
    benchmark_items = [
        (900, None),
        (901, ""),
        (902, "Two words!"),
        (None, random_text(3, 20)),
        (903, random_text(1, 40)),
        (903, random_text(1, 40)),
    ]
    extra_rows_by_table = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in edge_case_documents()
        ],
        "labels": [
            {"doc_id": None, "quality": 1},
            {"doc_id": 0, "quality": None},
            {"doc_id": 1, "quality": 0},
        ],
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in benchmark_items
        ],
    }
    for name, extra_rows in extra_rows_by_table.items():
        sample = pq.read_table(Path(small_dir, f"{name}.parquet"))
        id_column = sample.column_names[0]
        table = pa.Table.from_pylist(
            [row | {id_column: row[id_column] + 1000} for row in sample.to_pylist()]
            + extra_rows,
            sample.schema,
        )
        for column in CLASHING_COLUMNS:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
