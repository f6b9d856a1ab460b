"""The labelled training CSV: parse, validate and quarantine lines.

The CSV has no header and six fields: polarity, id, date, query, user, text.
Lines arrive as a table of raw strings (``line_id, file, line_no, line``),
so parsing is a set of JVM regular expressions over that column instead of
a file reader: every field is checked even though training uses only two,
which is what makes a line with five or seven fields malformed.

Parsing rules: fields are split at commas outside double quotes; a quoted
field ends at a quote followed by a comma or the line end, a doubled quote
inside is one quote, and the quotes are not part of the value.  Unquoted
fields are taken as they are.  A final carriage return is dropped first.
Any other quote inside a quoted field, an unclosed quote, or other than six
fields makes the line malformed.  Empty fields, quoted or not, are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_FIELDS = 6
_QUOTED = '"(?:[^"]++|"")*+"'
_UNQUOTED = '(?:[^,"][^,]*+)?'
_FIELD = f"({_QUOTED}|{_UNQUOTED})"
# \A and \z anchor at the very start and end; Java's $ would also match
# before a final line terminator.
LINE_PATTERN = "\\A" + ",".join([_FIELD] * N_FIELDS) + "\\z"
LABEL_PATTERN = "\\A-?[0-9]+\\z"

FIELD_NAMES = [f"c{i}" for i in range(N_FIELDS)]

REASON_MALFORMED = "malformed"
REASON_BAD_LABEL = "bad_label"
REASON_MISSING_TEXT = "missing_text"


def _without_final_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _field_value(raw: Column) -> Column:
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


# Unit separator: joins the six captured fields into one string so that a
# single regular-expression pass both checks and splits a line.
_JOIN = "\u001f"
_JOINED = _JOIN.join(f"${i + 1}" for i in range(N_FIELDS))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the six parsed fields ``c0``..``c5`` (null
    when the line is malformed) to a table with a ``line`` column.

    The anchored line pattern runs twice per line: once to test it and once
    to rewrite a well-formed line into its six fields joined by a unit
    separator.  Should a field itself contain that character, the fields
    are taken one by one with ``regexp_extract`` instead.  The match is
    produced by a generator (``inline``), which filters on the parsed
    fields cannot be pushed beneath, so later filters (valid lines,
    rejected lines) never re-run the pattern.
    """
    body = _without_final_cr(F.col("line"))
    ok = F.coalesce(body.rlike(LINE_PATTERN), F.lit(False))
    joined = F.split(F.regexp_replace(body, LINE_PATTERN, _JOINED), _JOIN)
    one_by_one = F.array(*[F.regexp_extract(body, LINE_PATTERN, i + 1) for i in range(N_FIELDS)])
    raw = F.when(ok, F.when(F.size(joined) == N_FIELDS, joined).otherwise(one_by_one))
    staged = lines.select("*", F.inline(F.array(F.struct(ok.alias("well_formed"), raw.alias("_raw")))))
    fields = [_field_value(F.col("_raw")[i]).alias(name) for i, name in enumerate(FIELD_NAMES)]
    return staged.select(*lines.columns, "well_formed", *fields)


def label_value(field: str | Column = "c0") -> Column:
    """The label: the field with surrounding blanks trimmed, when it is an
    optional minus sign and digits within 32-bit range; else null."""
    c = F.col(field) if isinstance(field, str) else field
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(LABEL_PATTERN), trimmed.try_cast("int"))


def csv_scan(lines: DataFrame) -> DataFrame:
    """One row per well-formed line with the six raw string fields."""
    return (parse_fields(lines).where("well_formed")
            .select("line_id", *FIELD_NAMES))


def training_projection(lines: DataFrame) -> DataFrame:
    """Each well-formed line reduced to an integer label (null when not an
    integer) and its text (null when empty).  Nothing is dropped here."""
    return (parse_fields(lines).where("well_formed")
            .select("line_id", label_value("c0").alias("label"), F.col("c5").alias("text")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``label``, ``text`` and ``reason`` (null for a valid
    line, else the first of malformed, bad_label, missing_text)."""
    parsed = parse_fields(lines).withColumn("label", label_value("c0"))
    reason = (F.when(~F.col("well_formed"), F.lit(REASON_MALFORMED))
              .when(F.col("label").isNull(), F.lit(REASON_BAD_LABEL))
              .when(F.col("c5").isNull(), F.lit(REASON_MISSING_TEXT)))
    return parsed.select("line_id", "file", "line_no", "line", "label",
                         F.col("c5").alias("text"), reason.alias("reason"))


def valid_examples(lines: DataFrame) -> DataFrame:
    """The lines fit for training: ``line_id, label, text``."""
    return classify_lines(lines).where(F.col("reason").isNull()).select("line_id", "label", "text")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The rejected lines, unchanged, with the reason they were rejected."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file", "line_no", "line", "reason"))



# Rows of one task are numbered consecutively in the low 33 bits of
# monotonically_increasing_id.
_ROW_BITS = (1 << 33) - 1


def read_csv_lines(spark, path: str) -> DataFrame:
    """Read raw CSV files as the lines table the parser takes: one row per
    line with ``line_id``, ``file`` (its full path), ``line_no`` (1-based)
    and ``line``.  The id is a 64-bit hash of path and line number, so it
    stays the same when other files arrive.

    Files are split and read in parallel as plain text.  A line's number is
    its split's offset within the file plus its position within the split.
    A first pass counts the lines of each split, and a second one reads the
    text, so no text is stored and no file is gathered into one task.  Both
    passes share one listing of the files and divide them alike.  A carriage
    return before each line break stays on the line, as the parser expects.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("_row"),
        F.col("value").alias("line"))
    counted = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = counted.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long")
    return raw.join(splits, ["_path", "_block"]).select(
        F.xxhash64("_path", line_no).alias("line_id"),
        F.col("_path").alias("file"), line_no.alias("line_no"), "line")
