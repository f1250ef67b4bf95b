"""Extraction jobs: from a column of bulletin text to typed posting fields.

All of these are narrow transforms (one row in, one row out, no shuffle), built from
built-in expressions only, so they work on batch tables and on streams alike and keep
the whole projection in generated code. The flat text is computed once in its own
projection and every rule reads it from there.
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.bulletin import CLASSIC_EXTRACTORS, POSTING_RULES, Rule, as_rule
from jobsift.functions import bulletin as rules_mod
from jobsift.functions.text import flatten
from jobsift.schema import POSTING_FIELDS, PUBLISHED_COLUMNS

_FLAT = "__flat_text"
_SALARY = "__salary"


def apply_extractors(
    df: DataFrame,
    rules: Mapping[str, Rule | Callable[[Column], Column]] = CLASSIC_EXTRACTORS,
    text: str = "value",
) -> DataFrame:
    """Add one column per named rule, each computed from ``text``.

    A :class:`~jobsift.functions.bulletin.Rule` says whether it reads the flat text; a
    plain ``Column -> Column`` callable reads the raw text. Rules are independent: adding
    one adds its column and changes no other. The default rule set is the thirteen
    classic extractors (``salary`` as a struct, ``startdate``/``enddate`` as dates).
    """
    resolved = {name: as_rule(rule) for name, rule in rules.items()}
    raw = F.col(text)
    if any(r.reads_flat for r in resolved.values()):
        df = df.withColumn(_FLAT, flatten(raw))
    added = {name: r.fn(F.col(_FLAT) if r.reads_flat else raw) for name, r in resolved.items()}
    return df.withColumns(added).drop(_FLAT)


def extract_postings(df: DataFrame, text: str = "value", keep_text: bool = False, rules: Mapping[str, Rule] = POSTING_RULES) -> DataFrame:
    """Derive the 16 posting fields from each text; every input row gives exactly one row.

    Input columns other than ``text`` are kept in front (``text`` too when ``keep_text``),
    followed by the posting fields in declaration order. ``rules`` names the same fields as
    ``POSTING_RULES``.
    """
    keep = [c for c in df.columns if keep_text or c != text]
    withs = apply_extractors(df, rules, text)
    withs = withs.withColumnRenamed("salary", _SALARY)
    fields = [
        F.col(f"{_SALARY}.{name}").alias(name) if name in ("salary_start", "salary_end") else F.col(name)
        for name in POSTING_FIELDS
    ]
    return withs.select(*[F.col(c) for c in keep], *fields)


def publish(df: DataFrame, *extra: str) -> DataFrame:
    """Keep the 13 published posting columns (after any ``extra`` leading columns)."""
    return df.select(*extra, *PUBLISHED_COLUMNS)


# Single-field jobs: output column name(s) -> expression over (raw, flat).
_FIELD_JOBS: dict[str, Callable[[Column, Column], dict[str, Column]]] = {
    "file_name": lambda raw, flat: {"file_name": rules_mod.title(raw)},
    "position": lambda raw, flat: {"position": rules_mod.title(raw)},
    "classcode": lambda raw, flat: {"classcode": rules_mod.classcode(flat)},
    "salary": lambda raw, flat: {
        "salary_start": F.col(_SALARY).getField("salary_start"),
        "salary_end": F.col(_SALARY).getField("salary_end"),
    },
    "start_date": lambda raw, flat: {"start_date": rules_mod.start_date(flat)},
    "end_date": lambda raw, flat: {"end_date": rules_mod.end_date(flat)},
    "req": lambda raw, flat: {"req": rules_mod.requirements(flat)},
    "notes": lambda raw, flat: {"notes": rules_mod.notes(flat)},
    "duties": lambda raw, flat: {"duties": rules_mod.duties(flat)},
    "selection": lambda raw, flat: {
        "selection": F.array_join(F.col("parts"), ", "),
        "parts": F.col("parts"),
    },
    "experience_length": lambda raw, flat: {"experience_length": rules_mod.experience_length(flat)},
    "education_length": lambda raw, flat: {"education_length": rules_mod.education_length(flat)},
    "application_location": lambda raw, flat: {"application_location": rules_mod.application_location(flat)},
    "job_type": lambda raw, flat: {"job_type": rules_mod.job_type(flat)},
    "school_type": lambda raw, flat: {"school_type": rules_mod.school_type(flat)},
}


def extract_field(df: DataFrame, field: str, text: str = "value", keys: tuple[str, ...] = ("path", "modification_time")) -> DataFrame:
    """One-field extraction job: ``keys`` copied, then the field's column(s).

    ``field`` is a posting field name, or ``salary`` (two columns) or ``selection``
    (the joined string and the ``parts`` array).
    """
    raw = F.col(text)
    base = df.withColumn(_FLAT, flatten(raw))
    if field == "salary":
        base = base.withColumn(_SALARY, rules_mod.salary(F.col(_FLAT)))
    if field == "selection":
        base = base.withColumn("parts", rules_mod.selection_parts(F.col(_FLAT)))
    cols = _FIELD_JOBS[field](raw, F.col(_FLAT))
    return base.select(*keys, *[c.alias(n) for n, c in cols.items()])
