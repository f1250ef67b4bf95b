"""Declared schemas of the posting record and of the intake listings."""

from pyspark.sql import types as T

# The 16 posting fields in declaration order, with their types.
POSTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("classcode", T.StringType()),
        T.StructField("salary_start", T.DoubleType()),
        T.StructField("salary_end", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("req", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("duties", T.StringType()),
        T.StructField("selection", T.StringType()),
        T.StructField("experience_length", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("education_length", T.StringType()),
        T.StructField("school_type", T.StringType()),
        T.StructField("application_location", T.StringType()),
    ]
)

POSTING_FIELDS = [f.name for f in POSTING_SCHEMA.fields]
POSTING_TYPES = {f.name: f.dataType for f in POSTING_SCHEMA.fields}

# The 13 fields of a published record, in published order.
PUBLISHED_COLUMNS = [
    "file_name",
    "start_date",
    "end_date",
    "salary_start",
    "salary_end",
    "classcode",
    "req",
    "notes",
    "duties",
    "selection",
    "experience_length",
    "education_length",
    "application_location",
]

# A text listing as a folder-watching reader returns it.
BULLETIN_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# A file as Spark's binaryFile source returns it.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
