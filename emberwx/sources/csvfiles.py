"""Landed CSV files: lines to typed feed records, by header name.

Each line is parsed on its own: cells are separated by commas, a cell that starts with a
double quote runs to the matching quote (``""`` inside is a quote). Header names are
trimmed and lose every double quote; cells bind to the record's fields by those names,
case-sensitively. Cells are trimmed; missing-value markers and empty cells become NULL;
numeric fields take the cell's number or NULL; text fields keep the trimmed text. A
line with too few cells leaves the rest NULL; a blank line, or one that ends inside a
quote, gives no row.

Two inputs are supported: a table of lines (``file_name, line_no, line``), whose header
lines are joined back to the data lines by file, and whole files read by Spark's text
source, which keep their header in the same row and so need no join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberwx.feeds import Feed
from emberwx.functions.text import (
    CSV_LINE,
    CSV_LINE_SIMPLE,
    MISSING_MARKERS,
    clean_cell,
    csv_cells,
    header_name,
    parse_number,
    strip_space,
    unquote_cell,
)
from emberwx.functions.timecols import run_clock_epoch_seconds
from emberwx.operators.joins import BROADCAST_MAX_ROWS, join_small_side


def header_names(line: Column) -> Column:
    """The cleaned header names of a header line."""
    return F.transform(csv_cells(line), header_name)


# Spark's CSV parser, set to the rules above: double quotes enclose a cell, "" is a quote,
# white space is kept (it is trimmed afterwards) and nothing is turned to NULL by it.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Widest header parsed by Spark's CSV parser; wider files take the regular-expression path.
MAX_NATIVE_CELLS = 64
# Spark's CSV parser fails on lines of over 20,480 cells; junk lines near that take the other path.
MAX_NATIVE_COMMAS = 20_000


def _raw_cells(df: DataFrame, keep: list[str], width: int) -> DataFrame:
    """Add ``_cells``: the unquoted (not yet trimmed) cells of ``line``.

    Most lines go through Spark's native CSV parser (one call per line, parsed struct
    materialised once). A line with text after a closing quote, or a file wider than
    ``width`` cells, is split by regular expressions instead; both give the same cells.
    """
    width = max(1, min(width, MAX_NATIVE_CELLS))
    schema = ", ".join(f"c{i} string" for i in range(width))
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    native = (commas <= MAX_NATIVE_COMMAS) & F.col("line").rlike(CSV_LINE_SIMPLE) & (F.size("_names") <= width)
    staged = df.select(
        *keep, "_names", "line", native.alias("_native"),
        F.when(native, F.from_csv(F.col("line"), schema, CSV_OPTIONS)).alias("_parsed"),
    )
    fields = F.array(*[F.col("_parsed")[f"c{i}"] for i in range(width)])
    regex = F.transform(csv_cells(F.col("line")), unquote_cell)
    return staged.select(*keep, "_names", F.when(F.col("_native"), fields).otherwise(regex).alias("_cells"))


Markers = tuple[str, ...] | Mapping[str, tuple[str, ...]]


def _markers_for(markers: Markers, field: str) -> tuple[str, ...]:
    if isinstance(markers, Mapping):
        return tuple(markers.get(field, MISSING_MARKERS))
    return tuple(markers)


def _bind(df: DataFrame, feed: Feed, keep: list[str], markers: Markers) -> DataFrame:
    """Pick the record's fields from ``_cells`` by the header ``_names``, then type them.

    The first projection picks and cleans each needed cell; the second parses numbers,
    so each cell text is computed once however many times it is read.
    """
    texts = []
    for f in feed.csv_fields:
        pos = F.array_position(F.col("_names"), F.lit(f)).cast("int")
        cell = F.when(pos > 0, F.try_element_at(F.col("_cells"), pos))
        texts.append(clean_cell(cell, _markers_for(markers, f)).alias(f))
    picked = df.select(*keep, *texts)
    typed = []
    for f in feed.csv_fields:
        dtype = feed.record[f].dataType
        if isinstance(dtype, T.StringType):
            typed.append(F.col(f))
        else:
            typed.append(parse_number(F.col(f), dtype.simpleString()).alias(f))
    return picked.select(*keep, *typed, run_clock_epoch_seconds().alias("ingested_at"))


def _keep(line: Column) -> Column:
    return (strip_space(line) != "") & line.rlike(CSV_LINE)


def records_from_lines(
    lines: DataFrame,
    feed: Feed,
    markers: Markers = MISSING_MARKERS,
    broadcast_max_files: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Typed records from a table of lines ``file_name, line_no, line`` (line 1 is the header).

    Output: ``file_name, line_no``, the record fields, and ``ingested_at``, the run's clock
    in epoch seconds (one value for the whole run). ``markers`` is one set of
    missing-value texts for every column, or a mapping from field name to its own set.
    Header rows (one per file) are broadcast up to ``broadcast_max_files`` files, above
    which the join is shuffled.
    """
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", header_names(F.col("line")).alias("_names"))
        .dropDuplicates(["file_name"])
    )
    # One small job over the header rows: how many files, and the widest header.
    files, width = headers.agg(F.count(F.lit(1)), F.max(F.size("_names"))).first()
    data = lines.where((F.col("line_no") > 1) & _keep(F.col("line"))).select("file_name", "line_no", "line")
    joined = join_small_side(data, headers, ["file_name"], max_rows=broadcast_max_files, known_rows=files)
    cells = _raw_cells(joined, ["file_name", "line_no"], width or 1)
    return _bind(cells, feed, ["file_name", "line_no"], markers)


def records_from_files(files: DataFrame, feed: Feed, root: str, markers: Markers = MISSING_MARKERS) -> DataFrame:
    """Typed records from whole files (``path, value``); the header is the file's first line."""
    # The header is read before the lines are dealt out, so that no line carries the file's text.
    split = files.select(
        relative_path(F.col("path"), root).alias("file_name"),
        header_names(F.substring_index(F.col("value"), "\n", 1)).alias("_names"),
        F.split(F.col("value"), "\n").alias("_lines"),
    )
    exploded = split.select("file_name", "_names", F.posexplode("_lines").alias("_pos", "line"))
    data = exploded.where((F.col("_pos") > 0) & _keep(F.col("line"))).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "_names", "line",
    )
    cells = _raw_cells(data, ["file_name", "line_no"], MAX_NATIVE_CELLS)
    return _bind(cells, feed, ["file_name", "line_no"], markers)


def relative_path(uri: Column, root: str) -> Column:
    """A file URI as reported by Spark, made relative to ``root`` and URL-decoded."""
    decoded = F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    no_scheme = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root_path = _path_part(root).rstrip("/") + "/"
    return F.when(no_scheme.startswith(root_path), F.substring(no_scheme, len(root_path) + 1, 1 << 30)).otherwise(no_scheme)


def _path_part(root: str) -> str:
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root):
        return unquote(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root))
    return os.path.abspath(root)


#: A landed file is one row of one task, so larger ones are refused.
MAX_LANDED_BYTES = 500_000_000


def read_landed_files(spark: SparkSession, root: str, max_bytes: int = MAX_LANDED_BYTES) -> DataFrame:
    """Every file below ``root`` as one row ``path, value`` (batch).

    Raises ValueError if a file is larger than ``max_bytes``. Load such a file as a table of lines
    and pass that to ``records_from_lines``, which reads it in parallel.
    """
    # Only names and sizes are read here, not the files.
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
    large = sizes.where(F.col("length") > max_bytes).first()
    if large is not None:
        raise ValueError(f"landed file {large['path']} has {large['length']} bytes; at most {max_bytes} can be read as one row")
    return (
        spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )


def stream_landed_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing below ``root`` as a stream of ``path, value``; each file read once.

    The query's checkpoint records which files were read, so a restart resumes without
    reading any file again.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select(F.col("_metadata.file_path").alias("path"), "value")
