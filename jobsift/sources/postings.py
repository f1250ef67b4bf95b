"""Posting feeds: JSON and CSV file bodies parsed under the declared 16-field schema.

Both parsers take a DataFrame of file listings (``path``, ``body`` and any other columns
to keep) and return one row per record, so they serve batch tables, folders read with
:mod:`jobsift.sources.files` and streams alike.

JSON is parsed in the JVM with ``try_parse_json`` into a VARIANT: keys are matched
exactly, each value is type-checked against its field, and a broken body becomes one
all-NULL record instead of an error. CSV needs per-file header mapping, which Spark's
CSV reader cannot do (it takes one header for all files), so each body is split into
cells by Python's ``csv`` module inside Arrow batches (``mapInArrow``), and typing is
done afterwards with Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from jobsift.schema import POSTING_FIELDS, POSTING_SCHEMA

BOM = "\ufeff"
# A cell or string "begins with a valid yyyy-MM-dd date" when it has these ten characters
# followed by the end or a non-digit (a time may follow).
LEADING_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[^0-9]|$)"
# A plain decimal number: optional sign, digits, optional fraction; no commas or exponent.
PLAIN_DECIMAL = r"^[+-]?\d+(?:\.\d+)?$"
_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(text, "^\uFEFF", "")


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only text."""
    return ~text.rlike(r"\S")


def leading_date(text: Column) -> Column:
    """The date a string begins with (``yyyy-MM-dd``, a time may follow); NULL if none or invalid."""
    return F.try_to_date(F.nullif(F.regexp_extract(text, LEADING_ISO_DATE, 1), F.lit("")), "yyyy-MM-dd")


# ---------------------------------------------------------------- JSON


# A number outside of strings, after everything that stands before it.
_JSON_NUMBER = r'\G((?:[^"\d\-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+\-]*+)'


def is_number(value: Column) -> Column:
    """Whether a VARIANT is a JSON number."""
    return F.schema_of_variant(value).rlike(_NUMERIC_VARIANT)


def json_text(value: Column, written: Column) -> Column:
    """A JSON string as it is, a number as it was written, and another value as its JSON text."""
    return F.try_variant_get(F.when(is_number(value), written).otherwise(value), "$", "string")


def _json_field(name: str, dtype: T.DataType) -> Column:
    value = F.col("obj")[name]
    if isinstance(dtype, T.DoubleType):
        return F.when(is_number(value), F.try_variant_get(value, "$", "double"))
    if isinstance(dtype, T.DateType):
        return F.when(F.schema_of_variant(value) == "STRING", leading_date(F.try_variant_get(value, "$", "string")))
    return json_text(value, F.col("written")[name])


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT parsing take objects that repeat a key (the last one counts), as JSON allows; sets the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def one_json_value(text: Column) -> Column:
    """The VARIANT of a text that is exactly one JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first of two array elements, the second being its own hash:
    only if nothing else stands in the text does the hash come second.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def json_documents(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``doc`` (the parsed VARIANT, NULL when invalid) and drops empty or blank bodies.

    ``doc_written`` is the same document with its numbers as strings: a VARIANT keeps the
    value of a number, not its spelling.
    """
    accept_repeated_keys(df.sparkSession)
    text = strip_bom(F.col(body))
    written = F.try_parse_json(F.regexp_replace(text, _JSON_NUMBER, '$1"$2"'))
    return df.where(~is_blank(text)).withColumns({"doc": one_json_value(text), "doc_written": written})


def _elements(doc: str) -> Column:
    """The elements of a top-level array, else the document itself."""
    return F.coalesce(F.try_variant_get(doc, "$", "array<variant>"), F.array(F.col(doc)))


def json_objects(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per record: each top-level object or array element, with its 1-based ``record_no``.

    ``obj`` is the record as ``map<string, variant>``; it is NULL for a non-object element
    and for an unparsable body (which still gives one record). ``written`` is the same with
    numbers as strings, spelled as in the body.
    """
    both = F.arrays_zip(_elements("doc").alias("obj"), _elements("doc_written").alias("written"))
    records = F.when(F.col("doc").isNull(), F.slice(both, 1, 1)).otherwise(both)
    exploded = json_documents(df, body).select("*", F.posexplode(records).alias("_pos", "_elem"))
    as_map = {name: F.try_variant_get(F.col("_elem")[name], "$", "map<string,variant>") for name in ("obj", "written")}
    return exploded.withColumns({"record_no": (F.col("_pos") + 1).cast("int"), **as_map}).drop("_pos", "_elem", "doc_written")


def parse_json_postings(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("path",), with_record_no: bool = False) -> DataFrame:
    """Posting records from JSON bodies under the declared schema (never inferred).

    A field takes the value of the key spelled exactly as the field; strings pass through
    unchanged (numbers as they are written, other JSON values as their JSON text), doubles need a JSON number, dates a
    string beginning with a valid ``yyyy-MM-dd``. A bad value nulls only its field.
    """
    objs = json_objects(df, body)
    fields = [_json_field(f.name, f.dataType).alias(f.name) for f in POSTING_SCHEMA.fields]
    extra = ["record_no"] if with_record_no else []
    return objs.select(*keep, *extra, *fields)


def meant_field(name: Column) -> Column:
    """The posting field that a key or header name means: equal but for case and for characters other than a-z and 0-9."""
    fields = F.create_map(*[F.lit(x) for f in POSTING_FIELDS for x in (f.replace("_", ""), f)])
    return fields[F.regexp_replace(F.lower(name), "[^a-z0-9]", "")]


def json_key_drift(df: DataFrame, body: str = "body") -> DataFrame:
    """Keys of posting objects that miss the schema: objects and files having each, and the field meant."""
    objs = json_objects(df, body).where(F.col("obj").isNotNull())
    keys = objs.select("path", F.explode(F.map_keys("obj")).alias("json_key"))
    off = keys.where(~F.col("json_key").isin(POSTING_FIELDS))
    per_file = off.groupBy("json_key", "path").agg(F.count("*").alias("n"))
    return per_file.groupBy("json_key").agg(F.sum("n").alias("objects"), F.count("*").alias("files")).select(
        "json_key", "objects", "files", meant_field(F.col("json_key")).alias("meant")
    )


def json_problems(df: DataFrame, body: str = "body") -> DataFrame:
    """Listings whose body is empty/blank (``empty``) or not one complete JSON value (``invalid_json``)."""
    accept_repeated_keys(df.sparkSession)
    text = strip_bom(F.col(body))
    reason = F.when(is_blank(text), "empty").when(one_json_value(text).isNull(), "invalid_json")
    return df.select("*", reason.alias("reason"), F.char_length(body).cast("long").alias("chars")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- CSV

def csv_records(body: str) -> Iterator[list[str]]:
    """Records of a CSV text as lists of cells; lines that are empty or only white space are none.

    A quoted cell may span lines, and one that never closes runs to the end of the text.
    """
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(body.removeprefix(BOM), newline=""):
            taken.append(line)
            yield line

    for cells in csv.reader(lines()):
        if any(line.strip(" \t\r\n\f\v") for line in taken):
            yield cells
        taken.clear()


def _csv_rows(df: DataFrame, body: str, keep: tuple[str, ...], added: T.StructType, rows_of: Callable[[Iterator[list[str]]], list[tuple]]) -> DataFrame:
    """The ``keep`` columns of each file with the rows that ``rows_of`` makes of its records."""
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            files, rows = [], []
            for file, text in enumerate(batch.column(len(keep)).to_pylist()):
                found = rows_of(csv_records(text or ""))
                files += [file] * len(found)
                rows += found
            kept = [batch.column(i).take(pa.array(files, pa.int32())) for i in range(len(keep))]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * len(types), types)]
            yield pa.RecordBatch.from_arrays(kept + columns, [*keep, *[f.name for f in added]])

    return df.select(*keep, F.col(body).alias("body")).mapInArrow(split, T.StructType([*df.select(*keep).schema.fields, *added]))


def csv_cells(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Raw cells per CSV record, one column per posting field, after the ``keep`` columns.

    The first record is the header; cells map to fields by exact header name (the first of
    equal names). ``cells`` and ``expected`` count the cells of the record and the header. A
    file whose header names no field, or without any record, gives one row with
    ``has_header = false``.
    """
    numbers = [T.StructField(name, T.IntegerType()) for name in ("record_no", "cells", "expected")]
    added = [*numbers, T.StructField("has_header", T.BooleanType()), *[T.StructField(f, T.StringType()) for f in POSTING_FIELDS]]

    def by_field(records: Iterator[list[str]]) -> list[tuple]:
        header = next(records, [])
        places = [header.index(f) if f in header else None for f in POSTING_FIELDS]
        if all(place is None for place in places):
            return [(None, None, None, False, *[None] * len(places))]
        return [
            (n, len(cells), len(header), True, *[cells[i] if i is not None and i < len(cells) else None for i in places])
            for n, cells in enumerate(records, start=1)
        ]

    return _csv_rows(df, body, keep, T.StructType(added), by_field)


def csv_named_cells(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """``record_no`` and the cells of each CSV record after the header, as (name, text) in header order."""
    added = T.StructType.fromDDL("record_no int, cells array<struct<name string, text string>>")

    def by_name(records: Iterator[list[str]]) -> list[tuple]:
        header = next(records, [])
        return [(n, [{"name": name, "text": text} for name, text in zip(header, cells)]) for n, cells in enumerate(records, start=1)]

    return _csv_rows(df, body, keep, added, by_name)


def _typed_cell(name: str, dtype: T.DataType) -> Column:
    cell = F.nullif(F.col(name), F.lit(""))
    if isinstance(dtype, T.DoubleType):
        return F.when(cell.rlike(PLAIN_DECIMAL), cell.try_cast("double")).alias(name)
    if isinstance(dtype, T.DateType):
        return leading_date(cell).alias(name)
    return cell.alias(name)


def parse_csv_postings(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("path",), with_record_no: bool = False, only_fitting: bool = False) -> DataFrame:
    """Posting records from CSV bodies with a header; headerless files give no rows.

    With ``only_fitting``, records with more or fewer cells than their header are left out.

    Doubles need a plain decimal number (no commas), dates a cell beginning with a valid
    ``yyyy-MM-dd``; an empty cell is NULL; other strings are the cell text unchanged.
    """
    cells = csv_cells(df, body, keep).where(F.col("has_header"))
    if only_fitting:
        cells = cells.where(F.col("cells") == F.col("expected"))
    extra = ["record_no"] if with_record_no else []
    return cells.select(*keep, *extra, *[_typed_cell(f.name, f.dataType) for f in POSTING_SCHEMA.fields])


def csv_quarantine(df: DataFrame, body: str = "body") -> DataFrame:
    """Paths of CSV files whose header names none of the posting fields."""
    return csv_cells(df, body).where(~F.col("has_header")).select("path", F.lit("no_header").alias("reason"))


def csv_problems(df: DataFrame, body: str = "body") -> DataFrame:
    """CSV files without a header and records whose cells do not fit it, with the reason.

    ``no_header`` (one row for the file), ``too_few_cells`` or ``too_many_cells`` (one per record).
    """
    reason = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.col("cells") < F.col("expected"), "too_few_cells")
        .when(F.col("cells") > F.col("expected"), "too_many_cells")
    )
    judged = csv_cells(df, body, keep=("path", "modification_time")).withColumn("reason", reason)
    return judged.where("reason is not null").select("path", "modification_time", "record_no", "reason", "cells", "expected")


def csv_header_check(df: DataFrame, body: str = "body") -> DataFrame:
    """Header of each CSV body against the schema: has_header, missing, extra, reordered."""
    first = F.regexp_extract(strip_bom(F.col(body)), r"^([^\r\n]*)", 1)
    names = F.transform(F.split(first, ","), lambda n: F.regexp_replace(n, r'^[\s"]+|[\s"]+$', ""))
    schema = F.array(*[F.lit(f) for f in POSTING_FIELDS])
    known = F.filter(names, lambda n: F.array_contains(schema, n))
    has_header = F.size(known) > 0
    missing = F.when(has_header, F.filter(schema, lambda f: ~F.array_contains(names, f))).otherwise(schema)
    extra = F.when(has_header, F.filter(names, lambda n: ~F.array_contains(schema, n))).otherwise(
        F.array().cast("array<string>")
    )
    in_schema_order = F.filter(schema, lambda f: F.array_contains(known, f))
    reordered = has_header & (F.size(known) == F.size(names)) & (known != in_schema_order)
    return df.select(
        "path",
        "modification_time",
        has_header.alias("has_header"),
        missing.alias("missing"),
        extra.alias("extra"),
        reordered.alias("reordered"),
    )
