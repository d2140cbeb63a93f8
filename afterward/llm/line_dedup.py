"""Line-level deduplication using a suffix array over line ids, implemented with DataFrame operations only.

Texts are split on line feeds and lines are compared exactly. A run of consecutive lines is a duplicate if the same
sequence starts earlier, either in a document with a smaller id or in the same document. A duplicate run of at least
``min_lines`` lines is removed regardless of its character count if it contains a letter or digit in any script.
Blank lines and closing braces repeat by chance, so a run without letters or digits must also have at least
``min_chars`` characters, including inner line feeds. The first occurrence of every line is always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterward.functions.sql import exprs
from afterward.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_EXPRS,
    apply_preserving_columns,
)
from afterward.llm.groups import (
    join_group_summary,
    store_with_partition_id,
    aggregate_groups,
)
from afterward.llm.suffix_array import rank_groups, build_suffix_array
from afterward.operators.ordering import forward_fill
from afterward.runtime import materialize_as_parquet

MIN_LINES = 1
MIN_CHARS = 50

_LINES = r"split(text, '\n')"
_HAS_LETTER_OR_DIGIT = r"content RLIKE '[\\p{L}\\p{N}]'"
# A segment is a maximal sequence of consecutive lines in a document that each occur more than once in the corpus.
_SEGMENT_KEY = (*DOCUMENT_KEY_COLUMNS, "first_line")


def deduplicate_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_runs`` per input row.

    ``removed_runs`` lists the maximal removed runs as zero-based ``first_line`` and ``n_lines``. A null text has
    no lines and stays null; a text with all its lines removed becomes empty. Rows with the same id and text are
    treated as one document and are not deduplicated against each other. Rows that share only the id are ordered by
    text hash. Null ids sort last, empty input returns no rows, and other columns are ignored.
    """
    result = _remove_duplicate_runs(
        documents.select("doc_id", "text"), min_lines, min_chars
    )
    return result.select("doc_id", "text", "n_lines", "n_removed", "removed_runs")


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become empty or whitespace-only as a result."""
    has_content = r"n_removed = 0 OR text RLIKE '\\S'"
    return apply_preserving_columns(
        documents,
        lambda df: _remove_duplicate_runs(df, min_lines, min_chars).filter(has_content),
    )


def _remove_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    keyed = documents.selectExpr("*", *DOCUMENT_KEY_EXPRS)
    segments = _find_candidate_segments(
        _find_repeated_lines(keyed, min_chars), min_lines, min_chars
    )
    runs = _merge_overlapping_runs(
        _find_duplicate_runs(build_suffix_array(segments, _SEGMENT_KEY))
    )
    retained_lines_expr = """flatten(zip_with(
        array_prepend(transform(runs, run -> run.first_line + run.n_lines), 0),
        array_append(runs.first_line, array_size(lines)),
        (resume, stop) -> slice(lines, resume + 1, stop - resume)))"""
    output_exprs = {
        "text": rf"IF(runs IS NULL, text, array_join({retained_lines_expr}, '\n'))",
        "n_lines": "bigint(coalesce(array_size(lines), 0))",
        "n_removed": "coalesce(aggregate(runs.n_lines, 0L, (total, more) -> total + more), 0)",
        "removed_runs": "coalesce(runs, array())",
    }
    joined = keyed.join(
        runs.hint("merge"), list(DOCUMENT_KEY_COLUMNS), "left"
    ).withColumn("lines", F.expr(_LINES))
    return joined.withColumns(
        {name: F.expr(expression) for name, expression in output_exprs.items()}
    )


def _find_repeated_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return lines that occur more than once, with their id as ``symbol``. Only these can be part of a duplicate run.

    ``chars`` is the line length, or ``min_chars`` if the line has a letter or digit, plus 1 for the line feed.
    """
    chars_expr = (
        f"IF({_HAS_LETTER_OR_DIGIT}, {min_chars}, length(content)) + 1 AS chars"
    )
    exploded = documents.selectExpr(
        *DOCUMENT_KEY_COLUMNS, f"posexplode({_LINES}) AS (line, content)"
    )
    lines = exploded.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "line", chars_expr, "unhex(md5(content)) AS digest"
    )
    lines = store_with_partition_id(lines, "lines")
    repeated_digests = (
        aggregate_groups(lines, ["digest"], "count(*) AS copies")
        .filter("copies > 1")
        .drop("copies")
    )
    with_symbols = join_group_summary(
        lines, rank_groups(repeated_digests, ["digest"], "symbol"), ["digest"]
    )
    return (
        with_symbols.select(*DOCUMENT_KEY_COLUMNS, "line", "chars", "symbol")
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )


def _find_candidate_segments(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return segments that meet the size thresholds, with candidate run lengths ``shortest`` to ``longest`` per line.

    Candidate runs are those that would fall below the thresholds without their first or last line. There are at
    most twice as many candidates as lines, and every longer run is a union of candidates.
    """
    document_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("line")
    segment_start = F.when(
        ~F.lag("line").over(document_window).eqNullSafe(F.col("line") - 1),
        F.col("line"),
    )
    segmented = lines.withColumns(
        {
            "opening": segment_start,
            "chars_before": F.sum("chars").over(document_window) - F.col("chars"),
        }
    ).withColumn("first_line", F.max("opening").over(document_window))

    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("chars_before")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = segmented.withColumns(
        {
            "start": F.expr("line - first_line"),
            "length": F.count("*").over(full_segment_window).cast("int"),
            "chars_left": F.max(F.expr("chars_before + chars")).over(
                full_segment_window
            )
            - F.col("chars_before")
            - 1,
            "stretch_chars": F.sum("chars").over(full_segment_window) - 1,
            "lines_for_chars": F.count("*")
            .over(segment_window.rangeBetween(0, min_chars))
            .cast("int"),
        }
    )
    meets_thresholds = f"length - start >= {min_lines} AND chars_left >= {min_chars}"
    min_run_length = F.expr(
        f"IF({meets_thresholds}, greatest(lines_for_chars, {min_lines}), NULL)"
    )
    max_run_length = F.greatest(
        "shortest",
        F.coalesce(F.lead("shortest").over(segment_window), F.expr("length - start")),
    )
    return (
        with_stats.filter(f"length >= {min_lines} AND stretch_chars >= {min_chars}")
        .withColumn("shortest", min_run_length)
        .select(
            *_SEGMENT_KEY,
            "start",
            "length",
            "symbol",
            "shortest",
            max_run_length.alias("longest"),
        )
    )


def _find_duplicate_runs(suffixes: DataFrame) -> DataFrame:
    """Return duplicate runs, each identified by its starting suffix and ``n_lines``.

    All occurrences of a run form one interval of the suffix array, within which the longest common prefix (LCP)
    is at least the run length. The earliest occurrence in each interval is the original and is excluded.
    """
    run_key = [*_SEGMENT_KEY, "start", "n_lines"]
    candidates = materialize_as_parquet(
        suffixes.filter("shortest IS NOT NULL"), "suffix-array"
    )
    candidates = candidates.selectExpr(
        "*", "explode(sequence(shortest, longest)) AS n_lines"
    )
    with_boundaries = candidates.selectExpr(
        *run_key,
        "struct(n_lines, symbol, slot) AS order",
        "IF(lcp < n_lines, order, NULL) AS opener",
    )
    intervals = forward_fill(with_boundaries, "order", "opener").groupBy("opener")
    first_occurrences = intervals.agg(
        F.min(F.struct(*run_key)).alias("original")
    ).select("original.*")
    return candidates.join(first_occurrences.hint("merge"), run_key, "left_anti")


def _merge_overlapping_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent duplicate runs into one sorted ``runs`` array per document."""
    document_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("line")
    spans = duplicate_runs.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "first_line + start AS line", "line + n_lines AS stop"
    )
    prev_max_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", F.col("line") > prev_max_stop)
    runs = (
        with_gap_flags.withColumn("run", F.count_if("after_gap").over(document_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "run")
        .agg(*exprs("min(line) AS first_line", "max(stop) - min(line) AS n_lines"))
    )
    return runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_list(struct(first_line, n_lines))) AS runs")
    )
