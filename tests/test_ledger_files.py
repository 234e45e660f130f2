"""Raw ledger CSV files read back into ledger rows (a round trip through files)."""

from __future__ import annotations

import csv
import io
import os

import pytest

from dockflow import jobs
from dockflow.operators.conform import CANONICAL_COLUMNS, normalize_header_text
from dockflow.sources.ledgers import LEDGER_FIELDS, land_ledgers, read_trip_ledgers
from dockflow.sources.tables import TableSet
from tests.compare import normalized

COLUMNS = ["ledger", "line_no", *LEDGER_FIELDS.values()]


def _write_ledgers(spark, tables_dir: str, out: str) -> list[tuple]:
    """Write each landed ledger as a CSV file with its own header and encoding; return the rows written."""
    t = TableSet(spark, tables_dir)
    manifest = {r.ledger: (r.header, r.encoding) for r in t.ledger_files.collect()}
    rows = t.ride_ledger.select(*COLUMNS).distinct().collect()
    by_ledger: dict[str, list] = {}
    for r in rows:
        by_ledger.setdefault(r.ledger, []).append(r)
    written = []
    for ledger, lines in by_ledger.items():
        header, encoding = manifest[ledger]
        lines.sort(key=lambda r: r.line_no)
        if [r.line_no for r in lines] != list(range(2, len(lines) + 2)):
            continue
        names = [CANONICAL_COLUMNS.get(normalize_header_text(h)) for h in header.split(",")]
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        for r in lines:
            w.writerow(["" if n is None or r[LEDGER_FIELDS[n]] is None else r[LEDGER_FIELDS[n]] for n in names])
            written.append(tuple(r[c] if c in ("ledger", "line_no") or
                                 any(LEDGER_FIELDS[n] == c for n in names if n) else None for c in COLUMNS))
        path = os.path.join(out, ledger)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        codec = "latin-1" if encoding == "latin-1" else "utf-8"
        with open(path, "wb") as f:
            f.write((header + "\n" + buf.getvalue()).encode(codec))
    return written


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ledger_files_round_trip(spark, data_root, dataset, tmp_path):
    tables_dir = os.path.join(data_root, dataset)
    written = _write_ledgers(spark, tables_dir, str(tmp_path))
    assert written
    got = read_trip_ledgers(spark, str(tmp_path), TableSet(spark, tables_dir).ledger_files)
    assert got.columns == COLUMNS
    assert normalized([tuple(r) for r in got.collect()]) == normalized(written)


def test_no_files_reads_no_rows(spark, tmp_path):
    assert read_trip_ledgers(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landed_files_read_as_a_csv_parser_does(spark, data_root, dataset):
    tables_dir = os.path.join(data_root, dataset)
    t = TableSet(spark, tables_dir)
    encodings = {r.ledger: r.encoding for r in t.ledger_files.collect()}
    expected = []
    for file in t.ledger_bytes.collect():
        header, *records = csv.reader(io.StringIO(file.content.decode(encodings[file.ledger]), newline=""))
        at = {LEDGER_FIELDS.get(CANONICAL_COLUMNS.get(normalize_header_text(h))): i for i, h in enumerate(header)}
        expected += [(file.ledger, n, *(r[at[c]] or None if c in at else None for c in COLUMNS[2:]))
                     for n, r in enumerate(records, 2)]
    got = jobs.read_trip_ledgers(spark, tables_dir)
    assert got.columns == COLUMNS
    assert normalized([tuple(r) for r in got.collect()]) == normalized(expected)


def test_quoted_line_breaks_and_quotes_stay_in_their_field(spark, tmp_path):
    # A made-up ledger.
    content = b'Trip Id,Start Station Name,User Type\r\n1,"A ""B"", C\nD","x ""y"" \nz"\r\n2,E,\r\n3,"","N/A"\r\n'
    files = spark.createDataFrame([("a b/ü 100%.csv", bytearray(content))], "ledger string, content binary")
    assert land_ledgers(files, str(tmp_path)) == 1
    rows = read_trip_ledgers(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.ledger, r.line_no, r.trip_id, r.user_type) for r in rows] == [
        ("a b/ü 100%.csv", 2, "1", 'x "y" \nz'), ("a b/ü 100%.csv", 3, "2", None), ("a b/ü 100%.csv", 4, "3", "N/A")]


def test_ledgers_land_only_below_their_folder(spark, tmp_path):
    files = spark.createDataFrame([("../out.csv", bytearray(b"Trip Id"))], "ledger string, content binary")
    with pytest.raises(Exception, match="outside its folder"):
        land_ledgers(files, str(tmp_path / "in"))
    assert not (tmp_path / "out.csv").exists()
