"""Strict CSV line parsing.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
Ingestion needs per-file column order and must reject malformed lines, so it splits lines itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf"\G({_FIELD}),"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    has_bom = line.startswith("\N{BYTE ORDER MARK}")
    return F.when(has_bom, F.substr(line, F.lit(2))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted field values, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(
        line.rlike(_WELL_QUOTED_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
