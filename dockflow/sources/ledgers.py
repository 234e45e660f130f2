"""Reading landed trip-ledger CSV files into ledger rows.

Ledger files drift: headers are respelled (``Trip  Duration``, ``Duration``),
columns are reordered, added or missing, some files start with a byte-order
mark, and files come in Latin-1 or UTF-8.  A multi-file CSV scan with a
header would map columns by position and silently swap reordered ones, so the
files are read without a header into positional fields (in each file's
encoding), and each record's fields are picked by the positions that its own
file's header record gives.

The result has the ``ride_ledger`` shape: ``ledger`` (path relative to the
root), ``line_no`` (the header is line 1) and every warehouse field as text,
NULL where the file has no such column.

Quoted fields may hold line breaks, so lines are counted as records, and
whether a line break ends a record is known only from the file's start: each
file is read by one task, as a stream, and many files in parallel.  The CSV
reader skips blank lines; they are not counted.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.operators.conform import CANONICAL_COLUMNS, normalize_header_name
from dockflow.schemas import CSV_TEXT

# Encoding names as written in the ledger manifest, and Spark's names for them.
ENCODINGS = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
             "utf-8": "UTF-8", "utf-8-sig": "UTF-8", "utf8": "UTF-8"}
DEFAULT_ENCODING = "ISO-8859-1"
# Per-file header positions are broadcast when at most this many files are read.
MAX_BROADCAST_FILES = 1_000_000
# Warehouse column names and the ledger-row column each one fills.
LEDGER_FIELDS = {
    "trip_id": "trip_id", "trip_duration_seconds": "trip_duration", "start_station_id": "start_station_id",
    "start_time": "start_time", "end_station_id": "end_station_id", "end_time": "end_time",
    "bike_id": "bike_id", "user_type": "user_type", "bike_model": "bike_model",
}


def _widest_header(spark: SparkSession, root: str) -> int:
    """The most fields that the first line of any ``*.csv`` under ``root`` has."""
    first = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
             .where(F.col("_metadata.file_block_start") == 0)
             .select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("seq"))
             .groupBy("file_path").agg(F.min_by("value", "seq").alias("header")))
    return first.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1


def _records(spark: SparkSession, paths: list[str], encoding: str, width: int = 1) -> DataFrame:
    """Every CSV record of the files as positional text fields, with its file and its place in reading order.

    The CSV source tokenizes natively into ``width`` positional columns;
    a record with fewer fields gets NULLs.  Headers are kept as records, so
    each file is mapped by its own header afterwards.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    reader = (spark.read.schema(schema).options(**CSV_TEXT | {"header": False})
              .option("encoding", encoding).option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    return reader.csv(paths).select(
        F.array(*[F.col(f"c{i}") for i in range(width)]).alias("fields"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.monotonically_increasing_id().alias("seq"),
    )


def number_records(records: DataFrame) -> DataFrame:
    """Adds ``line_no`` (1-based within each file) to records carrying file and seq."""
    in_file = Window.partitionBy("file").orderBy("seq")
    return records.withColumn("line_no", F.row_number().over(in_file)).drop("seq")


def header_positions(headers: DataFrame, aliases: dict[str, str], outputs: list[str], normalize) -> DataFrame:
    """Per file, the 1-based position of each output column in the file's header (NULL if absent).

    ``normalize`` turns a raw header field into a key of ``aliases``, whose
    values are output column names.
    """
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    fields = headers.select("file", F.posexplode("fields").alias("pos", "raw")).where(F.col("raw").isNotNull())
    named = fields.select("file", (F.col("pos") + 1).alias("pos"),
                          F.try_element_at(mapping, normalize(F.col("raw"))).alias("canonical"))
    return named.groupBy("file").agg(*[
        F.min(F.when(F.col("canonical") == name, F.col("pos"))).alias(f"pos_{name}") for name in outputs])


def _root_key(root: str) -> str:
    """``root`` without scheme and leading slashes, as it appears inside file URIs."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).strip("/")


def relative_path(file_uri, root: str):
    """Decoded path of ``file_uri`` below ``root`` ('+' kept literal)."""
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    key = _root_key(root) + "/"
    at = F.locate(key, decoded)
    return F.when(at > 0, decoded.substr(at + F.lit(len(key)), F.lit(1 << 20))).otherwise(decoded)


def _relative_text(path: str, root: str) -> str:
    key = _root_key(root) + "/"
    return path[path.index(key) + len(key):] if key in path else path


def _literal_path(path: str) -> str:
    """Escape glob characters so the path names exactly one file."""
    return "".join("\\" + c if c in "{}[]*?\\" else c for c in path)


def read_headed_csv(spark: SparkSession, root: str, aliases: dict[str, str], normalize,
                    encodings: dict[str, str] | None = None) -> DataFrame | None:
    """Rows of every ``*.csv`` under ``root``, each file's fields picked by its own header.

    Returns ``file`` (relative path), ``line_no`` and one text column per
    distinct value of ``aliases``; ``encodings`` maps relative paths to Spark
    charset names (default Latin-1).  None when there are no files.
    """
    files = _records(spark, [root], DEFAULT_ENCODING).inputFiles()
    if not files:
        return None
    by_encoding: dict[str, list[str]] = {}
    for f in files:
        rel = _relative_text(unquote(f), root)
        charset = encodings.get(rel, DEFAULT_ENCODING) if encodings is not None else DEFAULT_ENCODING
        by_encoding.setdefault(charset, []).append(_literal_path(unquote(f)))
    width = _widest_header(spark, root)
    records = reduce(DataFrame.unionByName, [_records(spark, paths, enc, width) for enc, paths in sorted(by_encoding.items())])
    outputs = list(dict.fromkeys(aliases.values()))
    numbered = number_records(records)
    positions = header_positions(numbered.where(F.col("line_no") == 1), aliases, outputs, normalize)
    if len(files) <= MAX_BROADCAST_FILES:
        positions = F.broadcast(positions)
    rows = numbered.where(F.col("line_no") > 1).join(positions, "file", "left")
    # element_at with a NULL position is NULL, so a column the file lacks comes out NULL.
    picked = [F.element_at("fields", F.col(f"pos_{name}")).alias(name) for name in outputs]
    return rows.select(relative_path(F.col("file"), root).alias("file"), "line_no", "file_time", *picked)


def read_trip_ledgers(spark: SparkSession, root: str, manifest: DataFrame | None = None) -> DataFrame:
    """Ledger rows of every ``*.csv`` under ``root`` (recursively), each file by its own header.

    ``manifest`` (ledger path relative to ``root``, encoding) names each file's
    encoding; files it does not list, or no manifest, are read as Latin-1.
    No files gives no rows.
    """
    encodings = None
    if manifest is not None:
        encodings = {r.ledger: ENCODINGS.get((r.encoding or "").lower(), DEFAULT_ENCODING)
                     for r in manifest.select("ledger", "encoding").collect()}
    rows = read_headed_csv(spark, root, CANONICAL_COLUMNS, normalize_header_name, encodings)
    if rows is None:
        return spark.createDataFrame([], "ledger string, line_no int, " +
                                     ", ".join(f"{c} string" for c in LEDGER_FIELDS.values()))
    return rows.select(F.col("file").alias("ledger"), "line_no",
                       *[F.col(name).alias(col) for name, col in LEDGER_FIELDS.items()])


def land_ledgers(ledger_bytes: DataFrame, root: str) -> int:
    """Write each ledger's ``content`` as a file at its path below ``root``; returns how many there are.

    The executors write, so ``root`` must be a folder that all of them share.
    A path that leads out of ``root`` is refused.
    """

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(root)
        for batch in batches:
            for ledger, content in zip(batch["ledger"], batch["content"], strict=True):
                place = posixpath.normpath(posixpath.join(top, ledger.as_py()))
                if not place.startswith(posixpath.normpath(top) + "/"):
                    raise ValueError(f"ledger path outside its folder: {ledger}")
                files.create_dir(posixpath.dirname(place), recursive=True)
                part = f"{place}.{uuid.uuid4().hex}"  # a repeated task leaves one whole file
                with files.open_output_stream(part) as out:
                    out.write(content.as_buffer())
                files.move(part, place)
            yield pa.record_batch({"ledger": batch["ledger"]})

    return len(ledger_bytes.select("ledger", "content").mapInArrow(land, "ledger string").collect())
