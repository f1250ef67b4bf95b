"""Small helpers for operators that add columns to any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.plans.tables import shared_dir


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of the table is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(df: DataFrame, *names: str) -> list[str]:
    """Columns of a table other than those named (in any case)."""
    gone = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in gone]


def col(name: str) -> Column:
    """Column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def field(name: str, kind: str | T.DataType) -> T.StructField:
    return T.StructField(name, T._parse_datatype_string(kind) if isinstance(kind, str) else kind)


def settled(df: DataFrame) -> DataFrame:
    """The table as a checkpoint in the shared folder: later steps read it, and a lost executor costs nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_type(df: DataFrame, key: str) -> str:
    """What ids are handled as: whole numbers, or else text."""
    return "bigint" if isinstance(df.schema[key].dataType, T.IntegralType) else "string"
