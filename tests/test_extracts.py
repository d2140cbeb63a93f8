"""Tests for CSV ingestion and cleaning. All input lines, including malformed ones, are synthetic."""

from __future__ import annotations

import csv

import pytest
from afterward.schemas import ENCOUNTER_RECORD, OPTIONAL_EXTRACT_COLUMNS
from afterward.sources.tables import read_table, stream_table, table_path
from tests.samples import make_input_df, make_encounter


def reference_split_csv_line(line):
    """Parse a CSV line into fields, one character at a time. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else [field or None for field in fields]


def make_csv_lines_df(spark, lines, file_id=1):
    records = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 2)
    ]
    return make_input_df(spark, "encounter_csv_lines", records)


def test_csv_extract_is_read_by_column_name(spark, tmp_path):
    record = make_encounter(
        1, payer_code="NA", diag_1="008", medical_specialty='Ear, "nose"', insulin=None
    )
    columns = [
        name
        for name in reversed(ENCOUNTER_RECORD)
        if name not in OPTIONAL_EXTRACT_COLUMNS
    ]
    with open(tmp_path / "raw_encounters.csv", "w", newline="") as file:
        header = [
            name.replace("_metformin", "-metformin").replace("a1c", "A1C")
            for name in columns
        ]
        csv.writer(file).writerows(
            [[*header, "unused"], [*(record[name] for name in columns), "x"]]
        )
    expected = record | dict.fromkeys(OPTIONAL_EXTRACT_COLUMNS)
    assert (
        read_table(spark, str(tmp_path), "raw_encounters").first().asDict() == expected
    )


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_parquet_column_raises_instead_of_returning_nulls(
    spark, tmp_path, read
):
    make_input_df(spark, "raw_encounters", [make_encounter(1)]).drop(
        "readmitted"
    ).write.parquet(table_path(tmp_path, "raw_encounters"))
    with pytest.raises(ValueError, match="lacks the required columns: readmitted$"):
        read(spark, str(tmp_path), "raw_encounters")
