"""CSV files landed line by line: ``(path, line_no, line)``.

Each line is split where it lies; the header line of each
file is joined back by path, so fields are looked up by header name without
collecting anything to the driver.  Lines must not hold quoted line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

BYTE_ORDER_MARK = "\ufeff"

# A field behind its comma: quoted, with inner quotes doubled, or plain.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def parse_csv_line(line: Column) -> Column:
    """One CSV line as ``array<string>``, however many fields it has."""
    whole = F.concat(F.lit(","), F.regexp_replace(line, "[\r\n]+$", ""))
    quoted = lambda f: (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(F.regexp_extract_all(whole, F.lit(_FIELD), F.lit(1)),
                       lambda f: F.when(quoted(f), inner(f)).otherwise(f))


def csv_records(lines: DataFrame, path: str, header_line: int = 1,
                first_line: int | None = None) -> DataFrame:
    """Records of one landed CSV file with its header.

    Output: ``(line_no, header array<string>, fields array<string>)`` for
    lines from ``first_line`` (default: the line after the header).  A byte
    order mark before the first header name is dropped.
    """
    first_line = header_line + 1 if first_line is None else first_line
    of_file = lines.where(F.col("path") == F.lit(path))
    # One header row per file: a bounded broadcast whatever the file size.
    header = (of_file.where(F.col("line_no") == header_line)
              .select("path", F.regexp_replace("line", "^" + BYTE_ORDER_MARK, "")
                      .alias("_h"))
              .select("path", parse_csv_line(F.col("_h")).alias("header")))
    body = (of_file.where(F.col("line_no") >= first_line)
            .select("path", "line_no",
                    parse_csv_line(F.col("line")).alias("fields")))
    return body.join(F.broadcast(header), "path").drop("path")


def under_header(name: str, header: Column, cells: Column) -> Column:
    """The cell under header text ``name`` (exact), null in a short row.  A row
    whose header lacks the name fails the job: its column was renamed or removed."""
    position = F.array_position(header, F.lit(name))
    return F.when(position > 0, F.get(cells, (position - 1).cast("int"))).otherwise(
        F.raise_error(F.lit(f"column not found: {name}")))


def field(name: str) -> Column:
    """The field of a record under header ``name``; empty fields are null."""
    return F.nullif(under_header(name, F.col("header"), F.col("fields")), F.lit(""))


def csv_table(lines: DataFrame, path: str, columns: Mapping[str, str],
              header_line: int = 1) -> DataFrame:
    """``line_no`` plus the named header columns, renamed per ``columns``."""
    records = csv_records(lines, path, header_line=header_line)
    return records.select("line_no", *[field(src).alias(dst)
                                       for src, dst in columns.items()])
