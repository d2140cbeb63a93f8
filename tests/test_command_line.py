from __future__ import annotations

import pytest

from afterward import cli
from afterward.queries.sql import load_statements
from afterward.schemas import ENCOUNTER_RECORD
from afterward.sources.tables import read_table, table_path
from tests.samples import to_csv_line, make_encounter


def test_ingested_csv_files_are_queryable(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    lines = [
        "\ufeff" + ",".join(ENCOUNTER_RECORD),
        to_csv_line(make_encounter(41)),
        "made-up faulty line",
    ]
    (tmp_path / "in" / "extract.csv").write_text("\n".join(lines))
    output_args = ["--output", str(tmp_path / "out")]
    cli.main(["ingest-csv", "--input", str(tmp_path / "in"), *output_args])
    capsys.readouterr()
    cli.main(
        [
            "sql",
            "SELECT concat(encounter_id, ' from line ', line_no) FROM ingested_encounters",
            *output_args,
        ]
    )
    assert "41 from line 2" in capsys.readouterr().out


def test_named_query_runs_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "cleaning_funnel",
            "--input",
            small_dir,
            "--save-to",
            str(tmp_path / "funnel"),
        ]
    )
    loaded_count = spark.read.parquet(str(tmp_path / "funnel")).first().loaded_rows
    assert (
        loaded_count
        == spark.read.parquet(table_path(small_dir, "raw_encounters")).count()
    )


def test_job_with_missing_input_raises_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --input"):
        cli.main(["clean", "--output", str(tmp_path)])
    with pytest.raises(LookupError, match="no table 'patients'"):
        cli.main(["score", "--output", str(tmp_path)])
