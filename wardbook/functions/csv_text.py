"""Regex-based parsing of the CSV dialect used by both feeds.

Cells are comma-delimited. A cell that starts with a quote extends to its closing quote, and quotes
inside it are escaped by doubling. No other characters are special and nothing is trimmed. Spark's
CSV reader silently repairs malformed quoting, but a load must detect it and reject the file.

All quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CELL = r'(?!")[^,]*+'
_NEXT_CELL = rf'\G("{_QUOTED_TEXT}"|{_UNQUOTED_CELL}),'
_WELL_FORMED_RECORD = rf'\A(?:(?:"{_QUOTED_TEXT}"|{_UNQUOTED_CELL}),)*+\z'
# Text after a closing quote makes the record malformed, but doesn't continue it onto the next line.
_CELLS_THEN_OPEN_QUOTE = (
    rf'(?:(?:"{_QUOTED_TEXT}"[^,]*+|{_UNQUOTED_CELL}),)*+"{_QUOTED_TEXT}\z'
)
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_record(record: Column) -> Column:
    """Split a record into cells, preserving their quotes. Return null if the quoting is malformed."""
    terminated = F.concat(record, F.lit(","))
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(_WELL_FORMED_RECORD),
        F.regexp_extract_all(terminated, F.lit(_NEXT_CELL), 1),
    )


def unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_header_names(header: Column) -> Column:
    """Return the header's column names, or an empty array if it is null, empty or malformed."""
    without_bom = F.regexp_replace(header, _BYTE_ORDER_MARK, "")
    names = F.when(
        without_bom != "",
        F.transform(split_record(without_bom), lambda cell: unquote(cell)),
    )
    return F.coalesce(names, F.array().cast("array<string>"))


def opens_quote(line: Column) -> Column:
    """Return whether a record's first line ends inside a quoted cell."""
    return line.contains('"') & line.rlike(rf"\A{_CELLS_THEN_OPEN_QUOTE}")


def keeps_quote_open(line: Column) -> Column:
    """Return whether a line that starts inside a quoted cell also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_TEXT}(?:\z|"[^,]*+,{_CELLS_THEN_OPEN_QUOTE})'
    )


def has_malformed_quoting(line: Column, starts_inside: bool) -> Column:
    """Return whether a closing quote is followed by anything other than a comma or the end of the line."""
    normalized = F.concat(F.lit('"'), line) if starts_inside else line
    return line.contains('"') & normalized.rlike(
        rf'\A(?:(?:"{_QUOTED_TEXT}"|{_UNQUOTED_CELL}),)*+"{_QUOTED_TEXT}"[^,]'
    )
