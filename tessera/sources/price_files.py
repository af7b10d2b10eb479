"""Parsers for raw per-asset price files, benchmark files and mixed feeds.

All functions take a line table (see :mod:`tessera.sources.lines`) and return
typed rows.  Validation rules are column expressions, so a whole landing
folder is cleaned in one pass with no Python per line.

Layouts handled:

* per-asset file ``<TICKER>.csv``: a header (normally
  ``Date,Adj Close,Close,High,Low,Open,Volume``, sometimes another column
  order), then one line per trading day;
* benchmark file: ``observation_date,<CODE>`` then ``YYYY-MM-DD,value`` lines;
* consolidated chunk: ``Ticker,Date,Adj Close,Close,High,Low,Open,Volume``;
* mixed feed: consolidated price lines and benchmark lines in one folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import leading_date, midnight, month_text
from tessera.functions.numbers import parse_decimal, parse_whole
from tessera.functions.text import (
    blank_to_null,
    field,
    quoted_fields,
    series_stem,
    split_fields,
    strip_bom,
    strip_ws,
    trimmed_fields,
)
from tessera.sources.workspace import stored

# Header names of a per-asset price file and the column each one fills.
HEADER_COLUMNS = (
    ("Date", "date"),
    ("Adj Close", "adj_close"),
    ("Close", "close"),
    ("High", "high"),
    ("Low", "low"),
    ("Open", "open"),
    ("Volume", "volume"),
)
PRICE_FIELDS = ("adj_close", "close", "high", "low", "open")
POSITIONAL_COLUMNS = tuple(col for _, col in HEADER_COLUMNS)

# Position of Close in the standard per-asset layout, counted from 0.
CLOSE_POS = 2
# Position of Close in the consolidated layout (Ticker first), counted from 0.
CONSOLIDATED_CLOSE_POS = 3

# First-field values that mark a benchmark header line (compared upper-cased).
BENCHMARK_HEADERS = ("OBSERVATION_DATE", "DATE", "RECORD_DATE")
# First-field values that mark a consolidated header line.
CONSOLIDATED_HEADERS = ("Ticker", "Symbol")

# Reasons a raw price line is rejected, in the order the rules are applied.
REJECT_REASONS = ("blank", "header", "short", "no_close", "bad_close", "bad_date")


# --------------------------------------------------------------------------
# Per-asset files read by position (fixed Close column)
# --------------------------------------------------------------------------


def _positional_rules(lines: DataFrame) -> DataFrame:
    """Attach the trimmed line's fields and the first rule each line breaks.

    Each stage is its own projection over columns of the previous one, so a
    field is trimmed, split and parsed once per line, not once per rule.
    """
    keep = lines.columns
    stage1 = lines.select(*keep, strip_ws("line").alias("_text"))
    stage2 = stage1.select(*keep, "_text", split_fields("_text").alias("_fields"))
    stage3 = stage2.select(
        *keep,
        (F.col("_text") == "").alias("_blank"),
        F.size("_fields").alias("_n"),
        strip_ws(field(F.col("_fields"), 0)).alias("_first"),
        strip_ws(field(F.col("_fields"), CLOSE_POS)).alias("_close_text"),
    )
    stage4 = stage3.select(
        *keep,
        "_blank",
        "_n",
        "_first",
        "_close_text",
        parse_decimal("_close_text").alias("_close"),
        leading_date("_first").alias("_day"),
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.lower("_first") == "date", F.lit("header"))
        .when(F.col("_n") < 3, F.lit("short"))
        .when(F.col("_close_text") == "", F.lit("no_close"))
        .when(F.col("_close").isNull(), F.lit("bad_close"))
        .when(F.col("_day").isNull(), F.lit("bad_date"))
    )
    return stage4.select(*keep, "_first", "_close", reason.alias("reason"))


def ingest_price_lines(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Clean raw per-asset price lines into ``(ticker, month, close)`` rows.

    The ticker is the decoded file name without ``.csv``; Close is taken by
    position (field 2) whatever the header says.  A line is dropped when it is
    blank, a ``Date`` header (any case), shorter than 3 fields, has an empty or
    non-finite close, or does not start with a valid ``YYYY-MM-DD`` date.
    ``month`` is the first 7 characters of the date as written, so a time and
    offset after it never move the month.  Zero and negative closes stay.
    """
    judged = _positional_rules(lines).where(F.col("reason").isNull())
    cols = [
        series_stem("file_path").alias("ticker"),
        F.substring("_first", 1, 7).alias("month"),
        F.col("_close").alias("close"),
    ]
    if keep_source:
        cols += ["file_path", "file_modified", "line_no"]
    return judged.select(*cols)


def quarantine_price_lines(lines: DataFrame) -> DataFrame:
    """Every line :func:`ingest_price_lines` drops, with the first rule it breaks.

    Together with the ingested rows this accounts for every line exactly once.
    """
    return (
        _positional_rules(lines)
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason")
    )


def parse_close_fields(lines: DataFrame) -> DataFrame:
    """Field 2 of every line with at least 3 fields, as written and as a number.

    ``close`` is null for blank text, ``null``, ``n/a``, ``NaN``, ``inf`` and
    any other non-finite or non-numeric value; a blank is never read as 0.
    """
    split = lines.select("file_path", "line_no", split_fields("line").alias("_fields"))
    raw = split.where(F.size("_fields") >= 3).select(
        "file_path", "line_no", field(F.col("_fields"), CLOSE_POS).alias("raw")
    )
    return raw.select("file_path", "line_no", "raw", parse_decimal(strip_ws("raw")).alias("close"))


def scan_positional(lines: DataFrame) -> DataFrame:
    """Read per-asset files by position into a typed table with a fixed schema.

    Line 1 of each file is its header and gives no row.  Every later line that
    is not blank gives one row: field ``i`` fills column ``i`` of
    ``date, adj_close, close, high, low, open, volume``; missing fields are
    null, extra fields ignored; values that do not parse are null.
    """
    body = lines.where(F.col("line_no") > 1).select("file_path", strip_ws("line").alias("_text"))
    split = body.where(F.col("_text") != "").select("file_path", trimmed_fields("_text").alias("_fields"))
    fields = F.col("_fields")
    cols = [F.col("file_path"), leading_date(field(fields, 0)).alias("date")]
    for pos, name in enumerate(PRICE_FIELDS, start=1):
        cols.append(parse_decimal(field(fields, pos)).alias(name))
    cols.append(parse_whole(field(fields, 6)).alias("volume"))
    return split.select(*cols)


# --------------------------------------------------------------------------
# Per-asset files read by header names
# --------------------------------------------------------------------------


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the 1-based position of each known column in its header.

    Header names are split on commas, trimmed and stripped of a leading
    byte-order mark; they match exactly, case included.  A position of 0 means
    the file lacks the column.
    """
    names = F.transform(split_fields(strip_bom(strip_ws("line"))), lambda n: strip_ws(n))
    return lines.where(F.col("line_no") == 1).select(
        "file_path",
        *[F.array_position(names, header).cast("int").alias(f"_pos_{col}") for header, col in HEADER_COLUMNS],
    )


def _by_header(lines: DataFrame) -> DataFrame:
    """Later lines of each file joined to their header positions, fields trimmed.

    The headers are stored first, so that Spark knows how few they are and
    sends them to the lines instead of shuffling those.
    """
    headers = stored(file_headers(lines), "file_headers")
    body = lines.where(F.col("line_no") > 1).select(
        "file_path", "file_modified", "line_no", strip_ws("line").alias("_text")
    )
    fields = body.select(
        "file_path", "file_modified", "line_no", (F.col("_text") == "").alias("_blank"),
        trimmed_fields("_text").alias("_fields"),
    )
    return fields.join(headers, "file_path", "inner")


def _named_field(col: str) -> Column:
    return F.get(F.col("_fields"), F.col(f"_pos_{col}") - 1)


def union_by_name(lines: DataFrame) -> DataFrame:
    """Stack per-asset files whose headers order the columns differently.

    Values are aligned by header name and kept as trimmed text (empty fields
    null); a column a file lacks is null.  Every non-blank later line is a
    row, duplicates included.  This replaces a union of one scan per file with
    a single scan and a join to the per-file header positions.
    """
    aligned = _by_header(lines).where(~F.col("_blank"))
    return aligned.select(
        "file_path",
        *[blank_to_null(_named_field(col)).alias(col) for col in POSITIONAL_COLUMNS],
    )


def parse_price_files(lines: DataFrame) -> DataFrame:
    """Parse per-asset files by header names into the consolidated layout.

    One row per later line whose Date field starts with a valid
    ``YYYY-MM-DD`` date (the time and offset after it are ignored).  Price
    fields that are missing, empty or not finite numbers are null; volume is a
    whole number or null.  Source columns (``file_path``, ``file_modified``,
    ``line_no``) are kept for lineage, revision merging and counting.
    """
    aligned = _by_header(lines)
    dated = aligned.select("*", leading_date(_named_field("date")).alias("_day")).where(F.col("_day").isNotNull())
    cols = [
        series_stem("file_path").alias("ticker"),
        midnight("_day").alias("trade_date"),
        *[parse_decimal(_named_field(col)).alias(col) for col in PRICE_FIELDS],
        parse_whole(_named_field("volume")).alias("volume"),
        "file_path",
        "file_modified",
        "line_no",
    ]
    return dated.select(*cols)


CONSOLIDATED_COLUMNS = ("ticker", "trade_date", *PRICE_FIELDS, "volume")


def consolidate_price_files(lines: DataFrame) -> DataFrame:
    """Per-asset files as one ticker-first, eight-column daily price table."""
    return parse_price_files(lines).select(*CONSOLIDATED_COLUMNS)


# --------------------------------------------------------------------------
# Consolidated chunks loaded by position
# --------------------------------------------------------------------------


def load_consolidated_lines(lines: DataFrame, quote: str | None = None) -> DataFrame:
    """Bulk-load consolidated chunk lines by position, skipping line 1 of each file.

    Every other non-blank line gives one row in the order ticker, trade_date,
    adj_close, close, high, low, open, volume.  Missing fields are null and
    values that do not parse are null, so repeated headers and junk lines load
    as rows of nulls, as a bulk load does.  Volume may carry a zero fraction
    (``123456.0``).  The ticker keeps white space around it.

    Every comma splits, unless ``quote`` names a character that encloses
    fields; commas between two of them then belong to the field.
    """
    body = lines.where((F.col("line_no") > 1) & (strip_ws("line") != ""))
    split = body.select((quoted_fields("line", 8, quote) if quote else split_fields("line")).alias("_raw")).select(
        "_raw", F.transform("_raw", strip_ws).alias("_fields")
    )
    fields = F.col("_fields")
    cols = [
        blank_to_null(field(F.col("_raw"), 0)).alias("ticker"),
        midnight(leading_date(field(fields, 1))).alias("trade_date"),
        *[parse_decimal(field(fields, pos)).alias(col) for pos, col in enumerate(PRICE_FIELDS, start=2)],
        parse_whole(field(fields, 7), allow_zero_fraction=True).alias("volume"),
    ]
    return split.select(*cols)


def load_correction_lines(lines: DataFrame) -> DataFrame:
    """Load correction lines by position, skipping line 1 of each file.

    Double quotes may enclose fields.  Every other non-blank line gives one row
    in the order ticker, name, trade_date, adj_close, close, high, low, open,
    volume, after the line's own ``file_path, file_modified, line_no``.  Missing,
    empty and unreadable fields are null.
    """
    source = ["file_path", "file_modified", "line_no"]
    body = lines.where((F.col("line_no") > 1) & (strip_ws("line") != ""))
    split = body.select(*source, quoted_fields(F.regexp_replace("line", "\\r$", ""), 9, '"').alias("_fields"))
    day, *prices, volume = [strip_ws(field(F.col("_fields"), pos)) for pos in range(2, 9)]
    return split.select(
        *source,
        *[blank_to_null(field(F.col("_fields"), pos)).alias(col) for pos, col in enumerate(("ticker", "name"))],
        midnight(F.when(F.length(day) == 10, leading_date(day))).alias("trade_date"),
        *[parse_decimal(text).alias(col) for text, col in zip(prices, PRICE_FIELDS)],
        parse_whole(volume).alias("volume"),
    )


# --------------------------------------------------------------------------
# Benchmark files and mixed feeds
# --------------------------------------------------------------------------


def ingest_benchmark_lines(lines: DataFrame) -> DataFrame:
    """Clean benchmark file lines into ``(observation_date, month, value)`` rows.

    Kept lines have exactly 2 fields, a first field that is not a header name
    (``observation_date``, ``DATE``, ``RECORD_DATE`` in any case) and starts
    with a valid date, and a finite number as value (``.`` and blanks are
    missing values).  Several lines in one month all stay.
    """
    split = lines.select(trimmed_fields(strip_ws("line")).alias("_fields"))
    two = split.where(F.size("_fields") == 2).select(
        field(F.col("_fields"), 0).alias("_first"), field(F.col("_fields"), 1).alias("_value")
    )
    parsed = two.where(~F.upper("_first").isin(*BENCHMARK_HEADERS)).select(
        leading_date("_first").alias("observation_date"), parse_decimal("_value").alias("value")
    )
    return parsed.where(F.col("observation_date").isNotNull() & F.col("value").isNotNull()).select(
        "observation_date", month_text("observation_date").alias("month"), "value"
    )


def split_mixed_feed(lines: DataFrame, close_pos: int = CONSOLIDATED_CLOSE_POS) -> DataFrame:
    """Route a mixed feed into price and benchmark records by field count.

    Lines of 7 or more fields are price lines (series in field 0, day in field
    1, value at ``close_pos``) unless field 0 is ``Ticker`` or ``Symbol``.
    Lines of exactly 2 fields are benchmark lines (day in field 0, value in
    field 1) unless field 0 is a header name.  Everything else, and any line
    without a valid day or a finite value, is dropped.  ``kind`` tells the two
    apart; see :func:`feed_prices` and :func:`feed_benchmark`.
    """
    split = lines.select(trimmed_fields(strip_ws("line")).alias("_fields"))
    fields = F.col("_fields")
    n = F.size(fields)
    first = field(fields, 0)
    upper_first = F.upper(first)
    is_price = (n >= 7) & ~first.isin(*CONSOLIDATED_HEADERS)
    is_bench = (
        (n == 2)
        & (upper_first != "DATE")
        & (upper_first != "OBSERVATION_DATE")
        & ~upper_first.contains("RECORD_DATE")
    )
    kind = F.when(is_price, F.lit("price")).when(is_bench, F.lit("benchmark"))
    routed = split.select(
        kind.alias("kind"),
        first.alias("_first"),
        F.when(is_price, field(fields, 1)).otherwise(first).alias("_day_text"),
        F.when(is_price, field(fields, close_pos)).otherwise(field(fields, 1)).alias("_value_text"),
    ).where(F.col("kind").isNotNull())
    parsed = routed.select(
        "kind",
        F.when(F.col("kind") == "price", F.col("_first")).alias("series"),
        leading_date("_day_text").alias("day"),
        parse_decimal("_value_text").alias("value"),
    )
    return parsed.where(F.col("day").isNotNull() & F.col("value").isNotNull()).select(
        "kind", "series", "day", month_text("day").alias("month"), "value"
    )


def feed_prices(routed: DataFrame) -> DataFrame:
    """Price records of a routed feed."""
    return routed.where(F.col("kind") == "price")


def feed_benchmark(routed: DataFrame) -> DataFrame:
    """Benchmark records of a routed feed."""
    return routed.where(F.col("kind") == "benchmark")
