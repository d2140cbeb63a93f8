"""Test input data. All patients, questions and corrupted values are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from afterward.runtime import create_local_df
from afterward.schemas import DRUGS, ENCOUNTER_RECORD, INPUT_TABLES, to_ddl

Record = dict[str, Any]

START_TIME = datetime(2023, 11, 20)
HOT_PATIENT = 9_999_999_999

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_DIAGNOSIS_CODES = [
    "428",
    "428.22",
    "0428",
    "4280",
    "410-411",
    "401",
    "414.01",
    "459",
    "460",
    "486",
    "496",
    "250",
    "250.",
    "251",
    "585.3",
    "599",
    "785.4",
    "786",
    "787",
    "788",
    "139",
    "140",
    "715",
    "999",
    "1000",
    "V58.67",
    "v58",
    "E888",
    "abc",
    "?",
    " ?",
    "",
    " ",
    "\t428\n",
    "\u00a0585\u3000",
    "\u2003",
    "4" * 20,
    "0" * 20 + "250",
    "٤٢٨",
    "-428",
    "É_1",
    None,
]
_COUNTS = [0, 0, 0, 0, 1, 1, 2, 3, 9, -1, 101, None]
_EDGE_CASE_VALUES = {
    "race": ["White"] * 6
    + ["Black"] * 3
    + ["?", "Unknown", "", None, "o'${env:HOME}\\", "\uffee", "😀"],
    "gender": ["Female"] * 12 + ["Male"] * 8 + ["Unknown/Invalid", None, "", "female"],
    "age": ["[70-80)"] * 6
    + ["[0-10)", "[90-100)", "[100-110)", "70-80", "?", "", None],
    "weight": ["?", "?", "[75-100)", None],
    "admission_type_id": [1, 1, 1, 3, 3, 2, 6, 8, 9, None],
    "discharge_disposition_id": [1] * 20 + [3, 11, 21, None],
    "admission_source_id": [7, 1, 99, None],
    "time_in_hospital": [0, 1, 2, 4, 5, 14, 45],
    "payer_code": ["?", "NA", "nan", "", None],
    "medical_specialty": [
        "?",
        "?",
        "Missing_or_Unknown",
        "General Inpatient",
        None,
        None,
        None,
        "é" * 101,
        "  ",
    ],
    "num_lab_procedures": [*range(0, 70, 7), -1, None],
    "num_procedures": [-1, -1, 0, 1, None],
    "num_medications": [0, 5, 14, 15, 25, -1, None],
    "number_outpatient": [*_COUNTS, 2**31 - 1],
    "number_emergency": _COUNTS,
    "number_inpatient": _COUNTS,
    "diag_1": _DIAGNOSIS_CODES,
    "diag_2": _DIAGNOSIS_CODES,
    "diag_3": _DIAGNOSIS_CODES,
    "max_glu_serum": ["None", "none", "Norm", ">200", ">300", "", None],
    "a1cresult": ["None", "NULL", "Norm", ">7", ">8", "", None],
    **dict.fromkeys(
        DRUGS, ["No"] * 90 + ["Steady", "Up", "Down", "no", "Up ", "", None]
    ),
    "insulin": ["No", "No", "Steady", "Up", "Down", "Held", None],
    "readmitted": ["<30", "<30", ">30", "NO", "NO", " <30", None],
    "followup_days": [0, 3, 12, 29, 30, 31, 400, -2, None],
}
_QUESTION_PARTS = [
    "",
    " ",
    "\t",
    "\u00a0",
    "\n",
    "Hi",
    "hello",
    "help",
    "who are you",
    "PRESCRIBE",
    "prescribed",
    "éprescribe",
    "𝐀prescribe",
    "😀prescribe",
    "diagnose_",
    "diagnose²",
    "order",
    "in order to",
    "order\u00a0x",
    "dosage of é should be",
    "discontinue x and start",
    "Do I have",
    "do i  have",
    "required",
    "warning",
    "why",
    "kidney",
    "heart failure",
    "insulin",
    "hypo",
    "visit",
    "o'clock",
    "退院",
    "?",
]


def make_encounter(encounter_id: int, **values: Any) -> Record:
    """Build a typical cohort encounter, overriding the defaults with the given values."""
    defaults = {name: choices[0] for name, choices in _EDGE_CASE_VALUES.items()}
    timestamps = {"discharged_at": START_TIME, "exported_at": START_TIME}
    return {
        "encounter_id": encounter_id,
        "patient_nbr": encounter_id,
        **defaults,
        **timestamps,
        **values,
    }


def make_input_df(
    spark: SparkSession, table: str, records: Sequence[Record]
) -> DataFrame:
    columns = INPUT_TABLES[table]
    return create_local_df(
        spark,
        ([record.get(name) for name in columns] for record in records),
        to_ddl(columns),
    )


def append_input_file(data_dir: Path, table: str, records: Sequence[Record]) -> None:
    """Atomically add a Parquet file to an input table so a running stream never reads a partial file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), schema), table_dir / ".incomplete"
    )
    (table_dir / ".incomplete").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Record]], files: int = 1
) -> str:
    """Write all input tables, creating empty ones for any missing from `tables`."""
    for name in INPUT_TABLES:
        for part in range(files):
            append_input_file(data_dir, name, tables.get(name, [])[part::files])
    return str(data_dir)


def to_csv_line(record: Record, quoted: bool = False) -> str:
    fields = [
        "" if record[name] is None else str(record[name]) for name in ENCOUNTER_RECORD
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if quoted else field for field in fields
    )


@cache
def awkward_tables() -> dict[str, list[Record]]:
    """Build skewed tables with nulls, ties and invalid values; one patient, chart or row is about a third of the data."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(
            days=rng.choice([0, 0, 1, 11, 12, 45, 400]), hours=rng.choice([0, 0, 23])
        )

    def random_encounter(encounter_id: int) -> Record:
        values = {
            name: rng.choice(choices) for name, choices in _EDGE_CASE_VALUES.items()
        }
        patient = HOT_PATIENT if rng.random() < 0.4 else rng.randrange(300)
        return make_encounter(
            encounter_id,
            patient_nbr=patient,
            discharged_at=rng.choice([random_timestamp()] * 9 + [None]),
            **values,
        )

    ids = [-(2**63), -5, 2**63 - 1, *range(1, 2400, 3)]
    hot_encounter = make_encounter(0, patient_nbr=3, number_inpatient=2)
    encounters = [hot_encounter, *map(random_encounter, ids)]

    def random_encounter_id() -> int:
        return rng.choice([0, 0, 0, 2, *rng.sample(ids, 5)])

    def random_score(model: str) -> float | None:
        edge_cases = [
            0.0,
            0.05,
            0.1,
            0.18,
            0.47,
            0.5,
            0.6,
            1.0,
            -1.0,
            37.5,
            float("nan"),
            None,
        ]
        return {
            "live": rng.choice([rng.random() * 0.4, rng.choice(edge_cases)]),
            "flat": 0.02,
        }.get(model, rng.choice(edge_cases))

    ids_by_model = {
        "live": [0, *ids[:600]],
        "flat": ids[::4],
        "tied": ids[::3],
        "rare": ids[5:8],
    }
    lines = [
        to_csv_line(record, quoted=rng.random() < 0.5) for record in encounters[:40]
    ]
    lines += [
        ",".join(ENCOUNTER_RECORD),
        "",
        None,
        lines[0] + ",",
        lines[1][1:],
        lines[2].replace(",", ";"),
    ]
    code_file_lines = [
        "3,before any section",
        "admission_type_id,description",
        '1," Urgent, ""now"" "',
        "01,again",
        "3,",
        "6,NULL",
        ",",
        None,
        '"admission_source_id","description"',
        "7,Same",
        "1,Same",
        '99,stray"',
        "1234567890,too long",
        "2,a,b",
        "admission_type_id,description",
        "9,reopened",
    ]
    searches = [
        (None, None, None, None),
        ("", "", -1, 3),
        ("CIRC", None, 7, 20),
        ("neo%ms", None, 3, -1),
        ("in_ury", None, 0, 0),
        ("99999", "High Risk", 9, 30),
        ("-", None, 5, 0),
        ("\\", None, 5, 0),
        ("%_", "high risk", 5, 0),
        ("İ", None, 5, 0),
        ("o'", None, 5, 0),
        ("1", "Clinical Alert", 2**31 - 1, 60),
        ("_", None, 4, 2**31 - 1),
    ]
    keywords = [
        ["diabetes", "insulin", "insulin"],
        ["heart failure", None],
        ["kidney", "退院"],
        ["tcm", "o'clock"],
        [],
        [""],
    ]
    tables = {
        "raw_encounters": encounters + [hot_encounter] * 400,
        "encounter_corrections": [
            random_encounter(rng.choice([*ids[:40], 5000, 5001]))
            | {
                "correction_id": i,
                "corrected_at": rng.choice([random_timestamp(), None]),
            }
            | {"voided": rng.choice([True, False, None])}
            for i in range(120)
        ],
        "score_log": [
            {
                "encounter_id": key,
                "model_name": model,
                "risk_score": random_score(model),
                "scored_at": random_timestamp(),
            }
            for model, keys in ids_by_model.items()
            for key in [*keys, 2]
        ],
        "triage_updates": [
            {
                "update_id": i,
                "encounter_id": random_encounter_id(),
                "updated_at": random_timestamp(),
                "received_at": random_timestamp(),
            }
            | {"status": rng.choice(["Contacted (48h)", "", "done"])}
            | {"notes": rng.choice([None, "", f"note\n{i}"])}
            for i in range(400)
        ],
        "assistant_requests": [
            {
                "request_id": i,
                "encounter_id": random_encounter_id(),
                "asked_at": random_timestamp(),
            }
            | {
                "user_query": rng.choice(["", " ", " "]).join(
                    rng.choices(_QUESTION_PARTS, k=rng.randint(1, 3))
                )
            }
            for i in range(600)
        ],
    }
    for records in tables.values():
        records += rng.sample(records, 25)
    tables |= {
        "chart_lookups": [
            {
                "lookup_id": i,
                "encounter_id": random_encounter_id(),
                "looked_up_at": START_TIME,
            }
            for i in range(60)
        ],
        "removal_requests": [
            {"removal_id": i, "patient_nbr": patient, "requested_at": START_TIME}
            for i, patient in enumerate([HOT_PATIENT, 3, 3, 17, None, -1])
        ],
        "encounter_csv_lines": [
            {"file_id": 1, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ],
        "code_file_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(code_file_lines, 1)
        ],
        "saved_searches": [
            dict(zip(INPUT_TABLES["saved_searches"], (i, *search), strict=True))
            for i, search in enumerate(searches)
        ],
        "guidelines": [
            dict.fromkeys(
                ("title", "authority", "source_citation", "evidence_level"),
                f"it's \\ ${{x}} {i}",
            )
            | {
                "guideline_id": f"G{9 - i}",
                "list_position": i // 2,
                "is_baseline": i == 4,
            }
            | {"keywords": words, "key_recommendations": words[::-1]}
            for i, words in enumerate(keywords)
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables
