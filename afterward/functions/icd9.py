"""Clinical categories and descriptions of ICD-9 diagnosis codes."""

from __future__ import annotations

from afterward.functions.sql import (
    WHITESPACE,
    any_of,
    case_when,
    literal,
    lookup,
    trim_whitespace,
)

MISSING_CATEGORY = "Missing_or_Other"
OTHER_CATEGORY = "Other"

# Inclusive numeric prefix ranges for each clinical category.
CATEGORY_RANGES = {
    "Circulatory": ((390, 459), (785, 785)),
    "Respiratory": ((460, 519), (786, 786)),
    "Digestive": ((520, 579), (787, 787)),
    "Diabetes": ((250, 250),),
    "Injury": ((800, 999),),
    "Musculoskeletal": ((710, 739),),
    "Genitourinary": ((580, 629), (788, 788)),
    "Neoplasms": ((140, 239),),
}

CATEGORIES = (*CATEGORY_RANGES, OTHER_CATEGORY, MISSING_CATEGORY)

# Descriptions are looked up by the code's first three characters, falling back to its category.
CONDITION_DESCRIPTIONS = {
    "401": "Essential hypertension",
    "410": "Acute myocardial infarction",
    "414": "Chronic ischemic heart disease",
    "428": "Congestive heart failure",
    "486": "Pneumonia organism unspecified",
    "491": "Chronic obstructive pulmonary disease",
    "496": "Chronic obstructive pulmonary disease",
    "585": "Chronic kidney disease",
    "599": "Urinary tract infection",
}
CATEGORY_DESCRIPTIONS = {
    "Circulatory": "Circulatory cardiovascular system disease",
    "Respiratory": "Respiratory disease pulmonary distress",
    "Digestive": "Digestive gastrointestinal disorder",
    "Diabetes": "Diabetes mellitus complication",
    "Injury": "Trauma injury or poisoning complication",
    "Musculoskeletal": "Musculoskeletal system connective tissue disorder",
    "Genitourinary": "Genitourinary renal tract condition",
    "Neoplasms": "Neoplasm malignant or benign tumor",
}
OTHER_DESCRIPTION = "Medical symptom observation or other condition"


def numeric_prefix(code: str) -> str:
    """Extract a code's leading digits as an integer, or 0 for V codes, E codes and other non-numeric text."""
    digits = f"regexp_extract({code}, {literal(f'^{WHITESPACE}*+0*([0-9]{{1,9}})')}, 1)"
    return f"coalesce(int(concat('0', {digits})), 0)"


def category(code: str, prefix: str | None = None) -> str:
    """Map a code to its clinical category. The result is never null.

    ``prefix`` optionally names a column with the precomputed ``numeric_prefix(code)``, which avoids
    re-extracting it for every range.
    """
    prefix = prefix or numeric_prefix(code)
    branches = [
        (
            any_of(f"{prefix} >= {low} AND {prefix} <= {high}" for low, high in ranges),
            name,
        )
        for name, ranges in CATEGORY_RANGES.items()
    ]
    is_missing = f"{code} IS NULL OR {code} = '?' OR {trim_whitespace(code)} = ''"
    return case_when([*branches, (is_missing, MISSING_CATEGORY)], OTHER_CATEGORY)


def format_code(code: str) -> str:
    """Format a code for use in a description, trimming whitespace and rendering null as 'nan'."""
    return f"coalesce({trim_whitespace(code)}, 'nan')"


def description(code: str, code_category: str) -> str:
    """Words for a code, such as 'Congestive heart failure (ICD-9 428.0)', from its ``shown_code``."""
    condition = f"IF({code_category} = '{OTHER_CATEGORY}', NULL, {lookup(f'left({code}, 3)', CONDITION_DESCRIPTIONS)})"
    fallback = lookup(code_category, CATEGORY_DESCRIPTIONS, OTHER_DESCRIPTION)
    return f"concat(coalesce({condition}, {fallback}), ' (ICD-9 ', {code}, ')')"
