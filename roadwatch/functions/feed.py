"""Validation and parsing of raw feed lines.

A feed line, after removing one trailing carriage return, holds eight
comma-separated fields (time_s, vid, spd, xway, lane, dir, seg, pos), each an
optional sign and ASCII digits that fit a signed 32-bit integer.  A ninth
field after another comma is ignored, whatever it holds.  Everything else is
malformed: blank lines, spaces, quotes, empty or missing fields, overflow.
"""

from pyspark.sql import Column, functions as F

from roadwatch.schema import REPORT_FIELDS

# Shape of a valid line; (?s) lets the ignored tail hold any character and \z
# anchors at the very end rather than before a final line terminator.
LINE_PATTERN = r"(?s)^[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?\z"


def clean_line(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, "\r\\z", "")


def line_fields(clean: Column) -> Column:
    """array<int> of the first eight fields; an element is null where it does not parse."""
    parts = F.split(clean, ",", len(REPORT_FIELDS) + 1)
    return F.array(*[F.try_element_at(parts, F.lit(i + 1)).try_cast("int")
                     for i in range(len(REPORT_FIELDS))])


def line_is_valid(clean: Column, fields: Column) -> Column:
    """True when the cleaned line has the valid shape and all eight fields fit 32 bits."""
    return clean.rlike(LINE_PATTERN) & F.forall(fields, lambda v: v.isNotNull())


def line_problem(clean: Column, fields: Column) -> Column:
    """A short description of what is wrong with the line; null for a valid line."""
    parts = F.split(clean, ",")
    head = F.slice(parts, 1, len(REPORT_FIELDS))
    return (
        F.when(clean.rlike(LINE_PATTERN) & F.forall(fields, lambda v: v.isNotNull()), F.lit(None))
        .when(F.trim(clean) == "", F.lit("blank line"))
        .when(F.size(parts) < len(REPORT_FIELDS), F.lit("too few fields"))
        .when(F.exists(head, lambda p: p == ""), F.lit("empty field"))
        .when(F.exists(head, lambda p: p.rlike(r"\s")), F.lit("white space in a field"))
        .when(F.exists(head, lambda p: p.contains('"') | p.contains("'")), F.lit("quoted field"))
        .when(F.exists(head, lambda p: ~p.rlike(r"^[+-]?[0-9]+\z")), F.lit("non-numeric field"))
        .otherwise(F.lit("number does not fit 32 bits"))
    ).cast("string")
