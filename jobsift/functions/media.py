"""Column rules for binary attachments: kind by extension, kind by leading bytes, content hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension (lower case) -> catalogue kind; anything else is "other".
KIND_BY_EXTENSION = {"pdf": "pdf", "png": "png", "jpg": "jpg", "jpeg": "jpg", "mp4": "mp4"}

# Leading-byte signatures, as upper-case hex: %PDF, PNG, JPEG/JFIF.
PDF_MAGIC = "25504446"
PNG_MAGIC = "89504E47"
JPG_MAGIC = "FFD8FF"
# An MP4 has the ASCII box type "ftyp" at bytes 5-8.
MP4_BOX = "66747970"


def file_name(path: Column) -> Column:
    """Last segment of a path or URI."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def kind_from_path(path: Column) -> Column:
    """pdf, png, jpg (jpg or jpeg), mp4 from the extension after the last dot, case-insensitive; else other."""
    ext = F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in KIND_BY_EXTENSION.items() for x in kv])
    return F.coalesce(mapping[ext], F.lit("other"))


def kind_from_bytes(content: Column) -> Column:
    """pdf, png, jpg or mp4 from the leading bytes; unknown otherwise (also for empty content)."""
    head = F.hex(F.substring(content, 1, 4))
    return (
        F.when(head.startswith(PDF_MAGIC), "pdf")
        .when(head.startswith(PNG_MAGIC), "png")
        .when(head.startswith(JPG_MAGIC), "jpg")
        .when(F.hex(F.substring(content, 5, 4)) == MP4_BOX, "mp4")
        .otherwise("unknown")
    )


def sha256_hex(content: Column) -> Column:
    """SHA-256 of a binary column as 64 lower-case hex digits."""
    return F.sha2(content, 256)


def sha256_text(text: Column) -> Column:
    """SHA-256 of a string's UTF-8 bytes as 64 lower-case hex digits."""
    return F.sha2(F.encode(text, "UTF-8"), 256)
