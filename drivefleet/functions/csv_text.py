"""CSV text split into records and fields with Spark's regular expressions.

A snapshot file arrives as one text value. These expressions tokenise it on the
executors without leaving the JVM: commas separate fields; a field that starts with
'"' may hold commas, line breaks and '""' for a quote; a quote inside an unquoted
field is literal text; records end at LF or CRLF, and a lone CR is text; empty lines are
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (ending where a separator or the end follows) or unquoted.
# Possessive quantifiers and an atomic group keep matching linear in the text size.
_FIELD = r'(?>"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'

# One record: fields separated by commas, up to (not including) its line break.
RECORD_PATTERN = _FIELD + r"(?:," + _FIELD + r")*+"

# One field within a record that has been prefixed with a comma: every field then
# follows exactly one comma, so no match is empty.
FIELD_PATTERN = r',((?>"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+))'

# A field written in quoted form.
_QUOTED = r'^"(?:[^"]++|"")*+"\z'

# Unicode white space at either end of a header name.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A line break where no quoted field can span lines.
_LINE_BREAK = r"\r?\n"


def csv_records(body) -> Column:
    """Array of the non-empty records of a CSV text, in order (header first).

    A text without any quote is split at line breaks directly; only texts holding a
    quote go through the quote-aware pattern.
    """
    b = _col(body)
    plain = F.split(b, _LINE_BREAK, -1)
    quoted = F.regexp_extract_all(b, F.lit(RECORD_PATTERN), 0)
    records = F.when(F.instr(b, '"') == 0, plain).otherwise(quoted)
    return F.filter(records, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """The value of one raw field: quotes removed and '""' turned into '"'."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    quoted = field.startswith('"') & field.rlike(_QUOTED)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(record) -> Column:
    """Array of the field values of one record, unquoted, untrimmed.

    A record without any quote is split at commas directly; only records holding a
    quote go through the quote-aware pattern.
    """
    r = _col(record)
    raw = F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(r, '"') == 0, F.split(r, ",", -1)).otherwise(F.transform(raw, unquote))


def csv_header(body) -> Column:
    """Field values of the first non-empty record of a CSV text, or NULL if it has none."""
    record = F.nullif(F.regexp_extract(_col(body), r"\A(?:\r?\n)*+(" + RECORD_PATTERN + ")", 1), F.lit(""))
    return F.when(record.isNotNull(), csv_fields(record))


def normalize_header_name(name) -> Column:
    """A header name as matched against store columns: trimmed and lower-cased."""
    return F.lower(F.regexp_replace(_col(name), _EDGE_WHITE_SPACE, ""))
