"""Clean customer rows to one spelling per value.  Cleaning a clean row changes nothing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only values each text column may keep.
TEXT_DOMAINS = {
    "gender": ["Male", "Female"],
    "PhoneService": ["Yes", "No"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "Churn": ["Yes", "No"],
}
# Other ways to write them, in lower case.
SYNONYMS = {"m": "Male", "f": "Female", "y": "Yes", "n": "No", "fibre optic": "Fiber optic",
            "no internet service": "No"}
# Smallest and largest usable numbers.
RANGES = {"SeniorCitizen": (0, 1), "tenure": (0, 72), "MonthlyCharges": (20, 110), "TotalCharges": (0, None)}

# Every character that Unicode calls white space.
_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def clean_text(value: Column, domain: list[str], synonyms: dict[str, str] = SYNONYMS) -> Column:
    """The spelling of ``domain`` that ``value`` means, or null.

    White space around and repeated inside, and the case of ASCII letters, do not matter.
    """
    plain = F.translate(F.trim(F.regexp_replace(value, _SPACE, " ")), ascii_uppercase, ascii_lowercase)
    spellings = {v.translate(str.maketrans(ascii_uppercase, ascii_lowercase)): v for v in domain}
    spellings = {k: v for k, v in synonyms.items() if v in domain} | spellings
    return F.coalesce(*[F.when(plain == k, F.lit(v)) for k, v in spellings.items()])


def clean_rows(df: DataFrame) -> DataFrame:
    """``df`` with clean text columns, and missing TotalCharges as 0.  Other columns stay."""
    total = F.coalesce(F.nanvl("TotalCharges", F.lit(0.0)), F.lit(0.0))
    return df.withColumns({c: clean_text(F.col(c), domain) for c, domain in TEXT_DOMAINS.items()} | {"TotalCharges": total})


def unusable(target: str = "Churn") -> Column:
    """Why a clean row cannot be trained on: the first column without a usable value, else null."""
    reasons = [F.when(F.col(target).isNull(), F.lit(f"no usable {target}"))]
    for c, (low, high) in RANGES.items():
        value = F.col(c).cast("double")
        inside = ~F.isnan(value) & (value >= low) & (F.lit(True) if high is None else value <= high)
        reasons.append(F.when(~F.coalesce(inside, F.lit(False)), F.lit(f"{c} missing or out of range")))
    return F.coalesce(*reasons)
