"""Parse raw CSV export lines into typed payment rows, quarantining bad lines.

Export files arrive as text lines (``file_name``, ``line_no``, ``line``).  Each
file starts with a header: an unnamed index column, then the 23 export
columns.  Parsing runs entirely in JVM expressions:

* one trailing carriage return is removed; blank lines and lines equal to
  the file's first line (its header) are skipped;
* a line must match the CSV grammar (fields separated by commas; a field in
  double quotes may hold commas, with inner quotes doubled); fields are
  extracted with one regular expression, unquoted, and an empty field is NULL;
* a data line is valid when it has exactly 24 fields and every typed field is
  NULL or parses
  (integers as optionally signed digits, decimals as plain decimal numbers,
  times and birth dates as real calendar values).

The per-file header is a one-row-per-file aggregate joined back behind a
size check, so no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudspark.functions.calendar import parse_date, parse_time
from fraudspark.operators.joins import attach_small
from fraudspark.sources.tables import TRANSACTION_SCHEMA

INDEX_COLUMN = "source_index"
EXPECTED_FIELDS = 1 + len(TRANSACTION_SCHEMA.fields)
# The header line the declared schema implies: an unnamed index, then the names.
EXPECTED_HEADER = "," + ",".join(f.name for f in TRANSACTION_SCHEMA.fields)

# A quoted field may hold commas, and so may a quoted stretch within another field.
# A double quote that nothing closes is a character like any.
_FIELD = r'"(?:[^"]|"")*+"(?=,|\z)|(?!")(?:[^,"]++|"[^"]*+"|")*+'
_LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_PATTERN = rf",({_FIELD})"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner ones; an empty field is NULL."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return (F.when(field.isin("", '""'), F.lit(None).cast("string"))
            .when(field.startswith('"'), inner).otherwise(field))


def _typed(text: Column, data_type: T.DataType, name: str) -> tuple[Column, Column]:
    """(typed value, is-bad flag) of one field's text."""
    if name == "trans_date_trans_time":
        value = parse_time(text)
    elif name == "dob":
        value = parse_date(text)
    elif isinstance(data_type, (T.LongType, T.IntegerType)):
        value = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    elif isinstance(data_type, T.DoubleType):
        value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (typed rows, quarantined lines).

    Typed rows carry ``file_name``, ``line_no``, ``source_index`` and the 23
    export columns; quarantined lines carry ``file_name``, ``line_no``,
    ``reason`` and the ``line`` text.
    """
    text = lines.select("file_name", "line_no",
                        F.regexp_replace("line", r"\r\z", "").alias("line"))
    headers = text.groupBy("file_name").agg(F.min_by("line", "line_no").alias("_header"))

    names = [INDEX_COLUMN] + [f.name for f in TRANSACTION_SCHEMA.fields]
    types = [T.LongType()] + [f.dataType for f in TRANSACTION_SCHEMA.fields]
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_FIELD_PATTERN), 1)
    # Staged projections: each field's text, then its typed value, then the
    # line's outcome.  Each stage reads the previous stage's columns, which
    # keeps every generated method small and evaluates each field once.
    texts = (text.where(~F.col("line").rlike(r"^\s*$"))
             .select("file_name", "line_no", "line",
                     F.col("line").rlike(_LINE_PATTERN).alias("_grammar_ok"),
                     fields.alias("_fields"))
             .select("file_name", "line_no", "line", "_grammar_ok",
                     F.size("_fields").alias("_count"),
                     *[_unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))).alias(f"_t{i}")
                       for i in range(len(names))]))
    typed_cols, bad_cols = [], []
    for i, (name, data_type) in enumerate(zip(names, types)):
        value, bad = _typed(F.col(f"_t{i}"), data_type, name)
        typed_cols.append(value.alias(name))
        bad_cols.append(bad.alias(f"_bad{i}"))
    typed = texts.select("file_name", "line_no", "line", "_grammar_ok", "_count",
                         *typed_cols, *bad_cols)
    problems = [F.when(F.col(f"_bad{i}"), F.lit(f"bad {name}")) for i, name in enumerate(names)]
    count = F.col("_count")
    line_reason = (F.when(~F.col("_grammar_ok"), F.lit("malformed quoting"))
                   .when(count != EXPECTED_FIELDS,
                         F.concat(F.lit(f"expected {EXPECTED_FIELDS} fields, found "),
                                  count.cast("string")))
                   .otherwise(F.nullif(F.concat_ws("; ", *problems), F.lit(""))))
    checked_lines = typed.select("file_name", "line_no", "line", line_reason.alias("_line_reason"),
                          *names)
    # The reason also depends on the joined header: else the optimizer would
    # filter before the join and repeat the parsing of all fields to do so.
    checked = (attach_small(checked_lines, headers, on="file_name", how="inner")
               .where(F.col("line") != F.col("_header"))
               .withColumn("reason", F.when(F.col("_header").isNull(), F.lit("no header"))
                           .otherwise(F.col("_line_reason"))))
    valid = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *names)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line")
    return valid, rejects

