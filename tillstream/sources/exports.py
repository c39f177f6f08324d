"""Delivered export files: format dispatch, header contract and record scans.

Exports arrive as rows of (file_name, batch_date, received_at, content).
CSV files are parsed inside the JVM: the text is split into records with a
quote-aware pattern (quoted fields may hold commas and line breaks), each
record is parsed with Spark's CSV parser (``from_csv``) and fields are
matched to the header by name. Workbooks need unzipping and XML decoding, so
they are decoded in Python on the executors, one file per call, spread
evenly over tasks.
"""

from __future__ import annotations

from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import tillstream
from tillstream.functions import null_if_token
from tillstream.schemas import SOURCE_COLUMNS
from tillstream.sources import workbook

# Ship this package's functions to Python workers by value, so executors do
# not need the package installed to decode workbooks.
cloudpickle.register_pickle_by_value(tillstream)

CSV_SUFFIX = ".csv"
WORKBOOK_SUFFIX = ".xlsx"

# Inside of a quoted field ("" stands for one quote). A quote opens a field only
# at the field's start; anywhere else it is text. Possessive quantifiers keep
# the match linear on long fields.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
# LF and CRLF end a record; a carriage return alone is text.
_PLAIN = r'(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_FIELD = rf'(?:"(?:[^"]++|"")*+"?{_PLAIN}|{_PLAIN})'
# One CSV record: fields between commas, up to a line break outside quotes; blank lines are none.
_CSV_RECORD = rf'(?=[^\n])(?!\r\n){_RECORD_FIELD}(?:,{_RECORD_FIELD})*+'
# One field of a record that has a comma put before it, so that each match takes one comma.
_CSV_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'

SCAN_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("record_number", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
)


def export_format_dispatch(exports: DataFrame) -> DataFrame:
    """Per file: 'csv' or 'xlsx' by case-sensitive suffix, otherwise rejected as unsupported."""
    fmt = (
        F.when(F.col("file_name").endswith(CSV_SUFFIX), F.lit("csv"))
        .when(F.col("file_name").endswith(WORKBOOK_SUFFIX), F.lit("xlsx"))
    )
    return exports.select(
        "file_name",
        "batch_date",
        fmt.alias("format"),
        fmt.isNotNull().alias("accepted"),
        F.when(fmt.isNull(), F.lit("unsupported_format")).alias("reason"),
    )


def _spread(exports: DataFrame) -> DataFrame:
    """Spread files over tasks, about the same number to each."""
    return exports.repartition(int(exports.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _csv_text() -> Column:
    """Content of a CSV file without its byte-order mark; NULL if it is not UTF-8."""
    return F.regexp_replace(F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", "")


def _csv_records(csv_files: DataFrame, landing: bool = False) -> DataFrame:
    """(file_name, header fields, record_number, record fields) for every CSV data record.

    For ``landing``, only of files that pass the column contract, with a row
    for the file itself, which has no record number.
    """
    records = F.regexp_extract_all(_csv_text(), F.lit(_CSV_RECORD), 0)
    with_header = csv_files.select("file_name", records.alias("_records")).select(
        "file_name", "_records", parse_csv_record(F.get("_records", F.lit(0))).alias("_header")
    )
    wanted = F.when(passes_contract(F.col("_header")), F.col("_records")) if landing else F.col("_records")
    # an outer explode, since Spark would test the records of an inner one first, and so split each text twice
    split = with_header.select("file_name", "_header", F.posexplode_outer(wanted).alias("_pos", "_record"))
    number = F.when(F.col("_pos") > 0, F.col("_pos").cast("long"))
    return split.where(F.col("_pos") >= 0 if landing else F.col("_pos") > 0).select(
        "file_name", "_header", number.alias("record_number"), F.when(F.col("_pos") > 0, parse_csv_record(F.col("_record"))).alias("_fields")
    )


def parse_csv_record(record: Column) -> Column:
    """A CSV record as an array of its fields, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, f"^{_QUOTED}", 1), F.lit('""'), F.lit('"'))
        after = F.regexp_extract(f, rf"(?s)^{_QUOTED}(.*)\z", 2)
        return F.when(f.startswith('"'), F.concat(inner, after)).otherwise(f)

    # most records have no quotes, and all their commas part fields
    return F.when(record.contains('"'), F.transform(raw, unquote)).otherwise(F.split(record, ",", -1))


def field_by_header(header: Column, fields: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(fields, pos.cast("int") - 1))


def csv_export_scan(exports: DataFrame, landing: bool = False) -> DataFrame:
    """Records of every '.csv' export: the eight source fields by header name, text verbatim."""
    csv_files = _spread(exports.where(F.col("file_name").endswith(CSV_SUFFIX)).select("file_name", "content"))
    named = _csv_records(csv_files, landing).select(
        "file_name", "record_number", *[field_by_header(F.col("_header"), F.col("_fields"), c).alias(c) for c in SOURCE_COLUMNS]
    )
    return named.select("file_name", "record_number", *[null_if_token(c).alias(c) for c in SOURCE_COLUMNS])


def _record_batch(name: str, records: list[tuple[int | None, dict[str, str]]]) -> pa.RecordBatch:
    columns = [[name] * len(records), [number for number, _ in records], *([cells.get(c) for _, cells in records] for c in SOURCE_COLUMNS)]
    types = [pa.string(), pa.int64(), *[pa.string()] * len(SOURCE_COLUMNS)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=SCAN_SCHEMA.fieldNames())


def _decode_workbooks(batches):
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist()):
            chunk = []
            try:
                for record in workbook.header_and_records(content)[1]:
                    chunk.append(record)
                    if len(chunk) >= 10_000:
                        yield _record_batch(name, chunk)
                        chunk = []
            except workbook.DAMAGED:
                pass  # the column contract rejects the file
            if chunk:
                yield _record_batch(name, chunk)


def _decode_for_landing(batches):
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist()):
            try:
                header, records = workbook.header_and_records(content)
                # held back until the end of the file, since damage may lie behind any record
                decoded = [_record_batch(name, chunk) for chunk in iter(lambda: list(islice(records, 10_000)), [])]
            except workbook.DAMAGED:
                continue
            if set(SOURCE_COLUMNS) <= set(header):
                yield _record_batch(name, [(None, {})])
                yield from decoded


def workbook_export_scan(exports: DataFrame, landing: bool = False) -> DataFrame:
    """Records of the first sheet of every '.xlsx' export: the eight source fields by header name."""
    books = _spread(exports.where(F.col("file_name").endswith(WORKBOOK_SUFFIX)).select("file_name", "content"))
    decoded = books.mapInArrow(_decode_for_landing if landing else _decode_workbooks, SCAN_SCHEMA)
    return decoded.select("file_name", "record_number", *[null_if_token(c).alias(c) for c in SOURCE_COLUMNS])


def export_scan(exports: DataFrame) -> DataFrame:
    """Records of every accepted export, CSV and workbook alike."""
    return csv_export_scan(exports).unionByName(workbook_export_scan(exports))


def landing_scan(exports: DataFrame) -> DataFrame:
    """Records of the accepted exports that pass the column contract, from one reading of each file.

    Each of these files also has a row of its own without record number or fields, even if it holds no records.
    """
    return csv_export_scan(exports, landing=True).unionByName(workbook_export_scan(exports, landing=True))


def _workbook_headers(batches):
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            try:
                header, records = workbook.header_and_records(bytes(content))
                for _ in records:
                    pass  # damage may lie behind the header
            except workbook.DAMAGED:
                header = None
            rows.append({"file_name": name, "header": header})
        yield pd.DataFrame(rows, columns=["file_name", "header"])


def export_headers(exports: DataFrame) -> DataFrame:
    """(file_name, header names in file order) of every accepted export; the header of a damaged file is NULL."""
    csv_files = exports.where(F.col("file_name").endswith(CSV_SUFFIX))
    text = _csv_text()
    first = F.regexp_extract(text, _CSV_RECORD, 0)
    csv_headers = csv_files.select(
        "file_name", parse_csv_record(first).alias("header")
    )
    books = _spread(exports.where(F.col("file_name").endswith(WORKBOOK_SUFFIX)).select("file_name", "content"))
    book_headers = books.mapInPandas(_workbook_headers, "file_name string, header array<string>")
    return csv_headers.unionByName(book_headers)


def column_contract_check(exports: DataFrame) -> DataFrame:
    """Per accepted export: header, expected names it lacks, extra names, and whether it passes.

    A CSV that is not UTF-8 or a workbook that cannot be opened has no header and does not pass.
    """
    return check_headers(export_headers(exports))


def passes_contract(header: Column) -> Column:
    """Whether ``header`` has every expected name."""
    return F.size(F.array_except(F.array(*[F.lit(c) for c in SOURCE_COLUMNS]), header)) == 0


def check_headers(headers: DataFrame) -> DataFrame:
    """``headers`` with what the column contract says about each ``header``: missing and extra names, and whether it passes."""
    expected = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    known = F.coalesce("header", F.array().cast("array<string>"))
    missing = F.array_except(expected, known)
    return headers.select(
        "*", missing.alias("missing"), F.filter(known, lambda c: ~F.array_contains(expected, c)).alias("extra"),
        (F.size(missing) == 0).alias("passed"),
    )
