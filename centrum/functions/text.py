"""Column expressions for the comma-separated point text format.

A point line looks like ``5.1,3.5,1.4,0.2,Iris-setosa``; a centroid line has
no label.  Lines may carry a trailing carriage return, trailing commas,
spaces around fields and numbers written as ``5``, ``5.10`` or
``5.100e+00``.  Parsing is done with Spark's regular expressions and casts;
rendering uses Spark's double-to-string cast, which writes a double the way
the JVM does: ``5.0``, ``0.25``, ``1.0E-4``, ``1.25E7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, an
# optional exponent; or NaN / Infinity with an optional sign on Infinity.
NUMBER = r"(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)"
NUMBER_PATTERN = rf"^{NUMBER}$"

# Numbers joined by commas.  The possessive '*+' keeps long vectors off the matcher's stack.
VECTOR_PATTERN = rf"^[ \t]*{NUMBER}[ \t]*(?:,[ \t]*{NUMBER}[ \t]*)*+\z"

# One cluster line: '(' centroid '#,' members joined by '#' ')'.
CLUSTER_LINE_PATTERN = r"^\((.*?)#,(.*)\)$"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, other controls)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def prepare_line(value: Column) -> Column:
    """Remove one trailing carriage return, then all trailing commas."""
    line = F.when(F.endswith(value, F.lit("\r")), F.left(value, F.length(value) - 1)).otherwise(value)
    return F.rtrim(line, F.lit(","))


def is_blank(c: Column) -> Column:
    return F.regexp_like(c, F.lit(r"^\s*$"))


def is_number(field: Column) -> Column:
    """True when the trimmed field reads as a decimal number."""
    return F.regexp_like(strip_ws(field), F.lit(NUMBER_PATTERN))


def to_double(field: Column) -> Column:
    """Parse one trimmed number field; null when it is not a number."""
    f = strip_ws(field)
    return F.when(F.regexp_like(f, F.lit(NUMBER_PATTERN)), f.try_cast("double"))


def split_fields(text: Column) -> Column:
    """Split on commas, keeping empty fields."""
    return F.split(text, ",", -1)


def all_numbers(fields: Column) -> Column:
    return F.forall(fields, lambda f: F.regexp_like(strip_ws(f), F.lit(NUMBER_PATTERN)))


def parse_numbers(fields: Column) -> Column:
    """``ARRAY<STRING>`` of number fields to ``ARRAY<DOUBLE>`` (caller checks them).  The cast itself skips white space."""
    return F.transform(fields, lambda f: f.try_cast("double"))


def ordinary_vector(dim: int, others: int = 0) -> str:
    """Pattern of most lines that hold ``dim`` finite numbers, followed by ``others`` fields of any text.

    Its numbers are too short to overflow a double, so such a line needs no further check.
    """
    number = r"[ \t]*[+-]?\d{1,99}(?:\.\d{0,99})?(?:[eE][+-]?\d\d?)?[ \t]*"
    return "^" + ",".join([number] * dim) + ",[^,]*" * others + r"\z"


def parse_vector(text: Column) -> Column:
    """Comma-separated numbers to ``ARRAY<DOUBLE>``; null if a field is not a number.

    Most texts are checked as a whole, and only the others field by field.
    """
    fields = split_fields(text)
    return F.when(F.regexp_like(text, F.lit(VECTOR_PATTERN)) | all_numbers(fields), parse_numbers(fields))


def format_double(x: Column) -> Column:
    """Shortest round-trip decimal text of a double in the JVM's notation."""
    return x.cast("double").cast("string")


def format_vector(features: Column) -> Column:
    """Join a vector's numbers by ',' with no spaces.

    A null vector or a null element gives null rather than silently
    shortening the text.
    """
    has_null = F.exists(features, lambda x: x.isNull())
    return F.when(
        features.isNotNull() & ~has_null,
        F.array_join(F.transform(features, lambda x: format_double(x)), ","),
    )
