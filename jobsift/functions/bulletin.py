"""Field rules for job bulletins, as Spark column expressions.

Each rule reads either the raw bulletin text (titles) or its flat text (everything
else; see :func:`jobsift.functions.text.flatten`). A rule never raises: no match, an
empty capture or an impossible date gives NULL. Patterns are case-sensitive unless they
say ``(?i)``, and the leftmost match wins. Two bulletin layouts are understood: the
classic one (title line, ``Class Code:``, ``Open Date: MM-dd-yy``) and the portal one
(``JOB NUMBER``, ``OPENING DATE MM/dd/yyyy``, filing periods); a portal pattern is tried
only when the classic one gives NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import all_captures, first_capture, first_line, label_on_match, trimmed_capture

# Pattern fragments. An amount has thousands commas and optional cents, so sums under
# $1,000 never count; number words are One..Ten capitalised plus one..five in lower case.
AMOUNT = r"\d{1,3}(?:,\d{3})+(?:\.\d\d)?"
COUNT = r"One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five"
MONTH = r"JANUARY|FEBRUARY|MARCH|APRIL|MAY|JUNE|JULY|AUGUST|SEPTEMBER|OCTOBER|NOVEMBER|DECEMBER"
# First letters of those month names: a lookahead on them lets the regex engine skip most
# positions before trying the twelve names (same matches, several times faster).
MONTH_INITIALS = "ADFJMNOS"
PLURAL = r"(?:S|\(S\))?"
# First letters of the number words and of the school kinds, used the same way.
COUNT_INITIALS = "OTFSENotf"
SCHOOL_INITIALS = "chtu"

# The bulletin patterns, one per field; ".portal" entries are the fallbacks.
CLASSCODE = r"Class Code: +(\d+)"
CLASSCODE_PORTAL = r"JOB NUMBER +(\d+)"
SALARY = rf"\$({AMOUNT}) *(?:to|-) *\$({AMOUNT})(?: +and +\$({AMOUNT}) +to +\$({AMOUNT}))?"
START_DATE = r"Open [Dd]ate: +(\d\d-\d\d-\d\d)\b"
START_DATE_PORTAL = r"OPENING DATE +(\d\d/\d\d/\d{4})"
END_DATE = rf"((?=[{MONTH_INITIALS}])(?:{MONTH}) \d{{1,2}}, \d{{4}})"
END_DATE_PORTAL = r"to \d{1,2}:\d\d [ap]\.m\.,? [A-Z][a-z]+, ([A-Z][a-z]+ \d{1,2}, \d{4})"
REQUIREMENTS = rf"(?s)REQUIREMENT{PLURAL}/ ?MINIMUM QUALIFICATION{PLURAL}(.*)PROCESS NOTE"
NOTES = r"(?s)NOTES?:(.*?)DUTIES"
NOTES_PORTAL = r"(?s)NOTES:(.*?)NOTICE:"
DUTIES = r"(?s)DUTIES:?(.*?)REQ[A-Z]"
SELECTION = r"([A-Z][a-z]+) \. "
EXPERIENCE_LENGTH = rf"\b(?=[{COUNT_INITIALS}])({COUNT}) years? of full[- ]time"
EDUCATION_LENGTH = rf"\b(?=[{COUNT_INITIALS}])({COUNT})[- ]years? (?:college|university)"
ONLINE = r"(?i)applications? will only be accepted on-?line"
JOB_TYPE = r"JOB TYPE +(FULL|PART)-TIME"
SCHOOL_TYPE = rf"(?i)\b(?=[{SCHOOL_INITIALS}])(college or university|high school|trade school|college|university)\b"

ONLINE_LABEL = "Online"
OFFLINE_LABEL = "Mail or In Person"


def title(raw: Column) -> Column:
    """Document name and job title: the first non-blank line of the raw text."""
    return first_line(raw)


def classcode(flat: Column) -> Column:
    """Digits after the first ``Class Code:`` label (leading zeros kept), else after ``JOB NUMBER``."""
    return F.coalesce(first_capture(flat, CLASSCODE), first_capture(flat, CLASSCODE_PORTAL))


def _amount(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("double")


def salary(flat: Column) -> Column:
    """Pay range as ``struct<salary_start, salary_end>``.

    The start is the bottom of the first range; the end is the top of a second range
    joined by ``and`` when present, else the top of the first range. The leftmost match
    is cut out once, and its groups are read from that short span.
    """
    span = F.regexp_extract(flat, SALARY, 0)
    top = F.coalesce(first_capture(span, SALARY, 4), first_capture(span, SALARY, 2))
    return F.struct(
        _amount(first_capture(span, SALARY, 1)).alias("salary_start"),
        _amount(top).alias("salary_end"),
    )


def two_digit_year_date(mm_dd_yy: Column) -> Column:
    """``MM-dd-yy`` with years 69-99 read as 19xx and 00-68 as 20xx; NULL when impossible."""
    yy = F.substring(mm_dd_yy, 7, 2).cast("int")
    century = F.when(yy >= 69, F.lit("19")).otherwise(F.lit("20"))
    full = F.concat(F.substring(mm_dd_yy, 1, 6), century, F.substring(mm_dd_yy, 7, 2))
    return F.try_to_date(full, "MM-dd-yyyy")


def start_date(flat: Column) -> Column:
    """Opening date from the labelled open date, else from the portal ``OPENING DATE`` block."""
    classic = two_digit_year_date(first_capture(flat, START_DATE))
    portal = F.try_to_date(first_capture(flat, START_DATE_PORTAL), "MM/dd/yyyy")
    return F.coalesce(classic, portal)


def end_date(flat: Column) -> Column:
    """Deadline: the first upper-case ``MONTH d, yyyy`` date, else the close of the first filing period."""
    classic = F.try_to_date(first_capture(flat, END_DATE), "MMMM d, yyyy")
    portal = F.try_to_date(first_capture(flat, END_DATE_PORTAL), "MMMM d, yyyy")
    return F.coalesce(classic, portal)


def requirements(flat: Column) -> Column:
    """Text from the minimum-qualifications heading to the last ``PROCESS NOTE`` after it."""
    return trimmed_capture(flat, REQUIREMENTS)


def notes(flat: Column) -> Column:
    """Text after a ``NOTE:``/``NOTES:`` label up to ``DUTIES``, else ``NOTES:`` up to ``NOTICE:``."""
    return F.coalesce(trimmed_capture(flat, NOTES), trimmed_capture(flat, NOTES_PORTAL))


def duties(flat: Column) -> Column:
    """Text after the ``DUTIES`` heading up to the nearest requirements heading."""
    return trimmed_capture(flat, DUTIES)


def selection_parts(flat: Column) -> Column:
    """Exam parts named before dot leaders, in order, repeats kept, as an array."""
    return all_captures(flat, SELECTION)


def selection(flat: Column) -> Column:
    """Exam parts joined by ``", "``; NULL when there are none."""
    return F.array_join(selection_parts(flat), ", ")


def experience_length(flat: Column) -> Column:
    """Number word before the first "year(s) of full-time"."""
    return first_capture(flat, EXPERIENCE_LENGTH)


def education_length(flat: Column) -> Column:
    """Number word before the first "year(s) college/university"."""
    return first_capture(flat, EDUCATION_LENGTH)


def application_location(flat: Column) -> Column:
    """``Online`` when applications are accepted only online, else ``Mail or In Person``."""
    return label_on_match(flat, ONLINE, ONLINE_LABEL, OFFLINE_LABEL)


def job_type(flat: Column) -> Column:
    """``Full-time`` or ``Part-time`` from the ``JOB TYPE`` label."""
    kind = first_capture(flat, JOB_TYPE)
    return F.when(kind.isNotNull(), F.concat(F.initcap(kind), F.lit("-time")))


def school_type(flat: Column) -> Column:
    """First kind of school named, in lower case."""
    return F.lower(first_capture(flat, SCHOOL_TYPE))


@dataclass(frozen=True)
class Rule:
    """A named text rule: a ``Column -> Column`` function and the text form it reads."""

    fn: Callable[[Column], Column]
    reads_flat: bool = True


def as_rule(rule: Rule | Callable[[Column], Column]) -> Rule:
    """Plain callables are rules over the raw text."""
    return rule if isinstance(rule, Rule) else Rule(rule, reads_flat=False)


# Rule set of the published posting record: output column -> rule.
POSTING_RULES: dict[str, Rule] = {
    "file_name": Rule(title, reads_flat=False),
    "position": Rule(title, reads_flat=False),
    "classcode": Rule(classcode),
    "salary": Rule(salary),
    "start_date": Rule(start_date),
    "end_date": Rule(end_date),
    "req": Rule(requirements),
    "notes": Rule(notes),
    "duties": Rule(duties),
    "selection": Rule(selection),
    "experience_length": Rule(experience_length),
    "job_type": Rule(job_type),
    "education_length": Rule(education_length),
    "school_type": Rule(school_type),
    "application_location": Rule(application_location),
}

# The same fields as bulletins of the classic layout alone state them, without the portal patterns.
CLASSIC_LAYOUT_RULES: dict[str, Rule] = {
    **POSTING_RULES,
    "classcode": Rule(lambda flat: first_capture(flat, CLASSCODE)),
    "start_date": Rule(lambda flat: two_digit_year_date(first_capture(flat, START_DATE))),
    "end_date": Rule(lambda flat: F.try_to_date(first_capture(flat, END_DATE), "MMMM d, yyyy")),
    "notes": Rule(lambda flat: trimmed_capture(flat, NOTES)),
}

# A thirteen-rule set under short extractor names: pay as one struct, dates as startdate and
# enddate, requirement and application_loc; the default of apply_extractors.
CLASSIC_EXTRACTORS: dict[str, Rule] = {
    "file_name": Rule(title, reads_flat=False),
    "position": Rule(title, reads_flat=False),
    "salary": Rule(salary),
    "startdate": Rule(start_date),
    "enddate": Rule(end_date),
    "classcode": Rule(classcode),
    "requirement": Rule(requirements),
    "notes": Rule(notes),
    "duties": Rule(duties),
    "selection": Rule(selection),
    "experience_length": Rule(experience_length),
    "education_length": Rule(education_length),
    "application_loc": Rule(application_location),
}
