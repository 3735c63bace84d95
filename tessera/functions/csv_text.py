"""Column expressions that parse and validate raw CSV line text.

Everything here is a built-in Spark SQL expression, so parsing runs inside
whole-stage code generation on the executors, never in Python workers.

Rules, applied to one line of a delivered file:

* cleaning drops one leading byte-order mark (U+FEFF) and one trailing carriage return;
* fields are split on commas outside double quotes, read left to right, and a
  field wrapped in double quotes loses the wrapping pair;
* INT is an optional sign and digits that fit in 32 bits, after trimming spaces;
* DOUBLE is a decimal or exponent number, or NaN, Inf, Infinity with an optional
  sign, after trimming spaces; the value is the nearest double;
* STRING is kept exactly, and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

# While a line is split on its other commas, one inside a quoted field is written
# as mark and 1, and a mark of the text itself as mark and 0.
_MARK = "\ue000"
_OWN_MARK, _HIDDEN_COMMA = _MARK + "0", _MARK + "1"

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^[+-]?NaN$"
POS_INF_PATTERN = r"^\+?Inf(inity)?$"
NEG_INF_PATTERN = r"^-Inf(inity)?$"
# Every text that parse_double accepts, as one pattern (for validation only).
DOUBLE_TEXT_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf(inity)?)$"


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def is_blank(cleaned: Column) -> Column:
    """Nothing, or only spaces, left after cleaning."""
    return F.trim(cleaned) == F.lit("")


def split_fields(cleaned: Column) -> Column:
    """Split on commas outside double quotes; unwrap quoted fields.

    A comma is outside quotes when an even number of quote characters precede it.
    Splitting the text on quotes makes every odd-numbered piece the inside of a
    quoted run; its commas are hidden, the line is split on the rest, and the
    hidden commas are put back.
    """
    pieces = F.split(F.replace(cleaned, F.lit(_MARK), F.lit(_OWN_MARK)), '"', -1)
    hidden = F.transform(
        pieces,
        lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(","), F.lit(_HIDDEN_COMMA))).otherwise(s),
    )
    raw = F.split(F.array_join(hidden, '"'), ",", -1)

    def unwrapped(f: Column) -> Column:
        f = F.replace(F.replace(f, F.lit(_HIDDEN_COMMA), F.lit(",")), F.lit(_OWN_MARK), F.lit(_MARK))
        wrapped = (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
        return F.when(wrapped, F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f)

    quoted = F.transform(raw, unwrapped)
    # Most lines hold no quote at all: a plain split gives the same fields.
    return F.when(F.instr(cleaned, '"') == 0, F.split(cleaned, ",", -1)).otherwise(quoted)


def parse_int(field: Column) -> Column:
    t = F.trim(field)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_double(field: Column) -> Column:
    t = F.trim(field)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(POS_INF_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
    )


def parse_string(field: Column) -> Column:
    return F.when(field != F.lit(""), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Typed value of one field, null when it is missing or does not parse."""
    if isinstance(data_type, IntegerType):
        return parse_int(field)
    if isinstance(data_type, DoubleType):
        return parse_double(field)
    if isinstance(data_type, StringType):
        return parse_string(field)
    raise TypeError(f"no CSV parser for {data_type}")


def field_parses(field: Column, data_type: DataType) -> Column:
    """True when a field is empty or parses as ``data_type`` (one pattern test;
    an INT is also cast, to refuse values beyond 32 bits)."""
    if isinstance(data_type, StringType):
        return F.lit(True)
    if isinstance(data_type, DoubleType):
        return (field == F.lit("")) | F.trim(field).rlike(DOUBLE_TEXT_PATTERN)
    return (field == F.lit("")) | parse_field(field, data_type).isNotNull()
