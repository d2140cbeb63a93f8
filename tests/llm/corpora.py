"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.llm import sql
from afterward.runtime import create_local_df
from tests.comparison import collect_rows

Document = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "doc",
    "version",
    "home",
    "carried",
    "score",
    "held_out",
    "fingerprint",
    "text_sha256",
    "kept",
    "lines",
    "runs",
    "n_removed",
    "n_words",
    "matches",
    "token_ids",
    "n_tokens",
    "label",
    "root",
    "start",
    "block",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "word",
    "Two WORDS",
    "two words",
    "ÉTÉ İstanbul ẞ",
    "été i̇stanbul ß",
    "日本語のテキスト 🙂🙂 no break  em 　 wide\x85 next\x1f\x00 nul",
    "  it's they'll I'M 'quoted' 12345 ½ <|endoftext|> trailing   ",
    "1234 ?! ...",
)


def random_text(seed: int, n_words: int, vocabulary: int = 500) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and very long texts, duplicate rows and ids, negative ids and a large duplicate cluster."""
    shared_text = random_text(1, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, f"{random_text(2, 5)}\n{shared_text}"),
        (20, f"{shared_text}\n{random_text(3, 20)}"),
        (21, random_text(4, 30)),
        (21, random_text(4, 30)),
        (22, random_text(5, 30)),
        (22, random_text(6, 30)),
        (None, random_text(5, 30)),
        (None, random_text(7, 30)),
        (None, None),
        (30, random_text(8, 40_000)),
        (31, "x" * 3_000),
        (2**40, shared_text.upper()),
        *((100 + i, random_text(9, 25)) for i in range(40)),
    ]


def make_corpus_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns for testing name conflicts.

    Each of ``CLASHING_COLUMNS`` holds its own name, and one all-null column has a name that needs quoting.
    """
    df = create_local_df(spark, documents, "doc_id long, text string").repartition(
        partitions
    )
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CLASHING_COLUMNS),
        F.expr("string(NULL) AS `a.b c`"),
    )


def binary(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def turn(doc_id: int | None) -> float:
    """Return a sort key that orders document ids with nulls last."""
    return float("inf") if doc_id is None else doc_id


def assert_retained_documents(
    actual_df: DataFrame, expected: Iterable[Document]
) -> None:
    """Assert that exactly the expected rows from ``make_corpus_df`` remain, with all other columns unchanged."""
    assert actual_df.columns == ["doc_id", "text", *CLASHING_COLUMNS, "a.b c"]
    assert Counter(collect_rows(actual_df)) == Counter(
        (*document, *CLASHING_COLUMNS, None) for document in expected
    )


def assert_matches_reference_sql(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql.statement(query_name))
        assert actual_df.columns == expected.columns
        assert Counter(collect_rows(actual_df)) == Counter(expected.fetchall())
