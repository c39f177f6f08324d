"""Exports read from a folder: CSV files and workbooks as shops drop them there.

A file lies at ``<root>/batch_date=<yyyy-MM-dd>/<file name>``; the file name may
itself have folders. CSV files are read line by line with Spark's text source,
so a large file is split over many tasks. A quoted field may hold line breaks,
and a task cannot see whether its part of a file starts inside one. So the
parts of large files are first scanned for how they end, for either start;
that tells where each begins. A record that reaches over the border of two
parts is put together from both.

A damaged file (a CSV that is not UTF-8, a workbook that cannot be opened)
lands nothing and is reported; the others land. Files of no bytes are passed
over, as Spark does not list them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions import null_if_token
from tillstream.schemas import SOURCE_COLUMNS
from tillstream.sources import workbook
from tillstream.sources.bronze import base_name, write_bronze
from tillstream.sources.exports import CSV_SUFFIX, WORKBOOK_SUFFIX, check_headers, export_format_dispatch, field_by_header, parse_csv_record

_CLOSED = rb'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_OPEN = rb'"(?:[^"]++|"")*+'
#: Lines after which a quoted field is still open, if the line starts outside of one, and inside.
_OPENS = re.compile(rb"(?:%b,)*+%b" % (_CLOSED, _OPEN))
_STAYS = re.compile(rb'(?:[^"]++|"")*+(?:"[^,]*+,(?:%b,)*+%b)?' % (_CLOSED, _OPEN))


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``."""
    if b'"' not in line:
        return inside
    return (_STAYS if inside else _OPENS).fullmatch(line) is not None


def _located(files: DataFrame) -> DataFrame:
    """``files`` with ``batch_date`` and ``file_name`` from their path."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    place = r"(?s)/batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.*)\z"
    return files.select(
        "*", F.regexp_extract(path, place, 1).try_cast("date").alias("batch_date"), F.regexp_extract(path, place, 2).alias("file_name"),
        F.col("_metadata.file_size").alias("size"),
    ).where("file_name <> ''")


def _reader(spark: SparkSession, source: str, suffix: str):
    return spark.read.format(source).option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")


def folder_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, batch_date, size) of every file in the folder; contents are not read."""
    return _located(_reader(spark, "binaryFile", "").load(root).select("_metadata")).select("file_name", "batch_date", "size")


def _csv_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = _located(_reader(spark, "text", CSV_SUFFIX).option("lineSep", "\n").load(root).select("value", "_metadata"))
    return lines.select(
        "batch_date", "file_name", "size", F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_block_length").alias("length"), F.col("value").cast("binary").alias("line"),
    )


def _parts(batches):
    """Runs of lines that belong to one part of a file."""
    for batch in batches:
        keys = list(zip(batch["batch_date"].to_pylist(), batch["file_name"].to_pylist(), batch["part"].to_pylist()))
        start = 0
        for at in range(1, len(keys) + 1):
            if at == len(keys) or keys[at] != keys[start]:
                yield keys[start], batch["line"].slice(start, at - start).to_pylist()
                start = at


def parts_starting_inside(lines: DataFrame) -> set[tuple]:
    """Parts of large files that start inside a quoted field.

    One row for each part of a file that has several is collected.
    """

    def scan(batches):
        ends: dict[tuple, list[bool]] = {}
        for key, found in _parts(batches):
            state = ends.setdefault(key, [False, True])
            for line in found:
                if b'"' in line:
                    state[:] = [ends_inside(line, inside) for inside in state]
        keys = list(zip(*ends)) or [[], [], []]
        columns = [pa.array(keys[0], pa.date32()), pa.array(keys[1], pa.string()), pa.array(keys[2], pa.int64())]
        columns += [pa.array([state[i] for state in ends.values()], pa.bool_()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, names=["batch_date", "file_name", "part", "outside", "inside"])

    split = lines.where(F.col("size") > F.col("length"))
    found, inside, before = set(), False, None
    for row in sorted(split.mapInArrow(scan, "batch_date date, file_name string, part long, outside boolean, inside boolean").collect()):
        inside = inside and before == row[:2]
        if inside:
            found.add(tuple(row[:3]))
        inside, before = row["inside"] if inside else row["outside"], row[:2]
    return found


def _csv_records(lines: DataFrame) -> DataFrame:
    """(batch_date, file_name, first, valid, record) for every record; ``first`` marks a file's header. Blank lines are none."""
    continued = parts_starting_inside(lines)

    def assemble(batches):
        held: list[bytes] = []
        current, inside, kind, header = None, False, "record", False

        def row(key, kind, header, text):
            return (*key, kind, header, text)

        for key, found in _parts(batches):
            rows = []
            if key != current:
                if held:
                    rows.append(row(current, "start" if kind == "record" else kind, header, b"\n".join(held)))
                current, held, header = key, [], key[2] == 0
                inside = key in continued
                kind = "rest" if inside else "record"
            for line in found:
                inside = ends_inside(line, inside)
                held.append(line)
                if not inside:
                    text = b"\n".join(held).removesuffix(b"\r")
                    if text or kind == "rest":
                        rows.append(row(key, kind, header and kind == "record", text))
                        header = header and kind != "record"
                    held, kind = [], "record"
            yield _record_batch(rows)
        if held:
            yield _record_batch([row(current, "start" if kind == "record" else kind, header, b"\n".join(held))])

    schema = "batch_date date, file_name string, part long, kind string, header boolean, text binary"
    pieces = lines.select("batch_date", "file_name", "part", "line").mapInArrow(assemble, schema)
    whole = pieces.where("kind = 'record'").select("batch_date", "file_name", "header", "text")
    if not continued:
        # then what is unfinished ends with its file
        whole = pieces.select("batch_date", "file_name", "header", "text")
    else:
        # the beginning of a record and what later parts hold of it
        in_order = Window.partitionBy("batch_date", "file_name").orderBy("part", F.when(F.col("kind") == "rest", 0).otherwise(1))
        torn = pieces.where("kind <> 'record'").withColumn("number", F.count_if(F.col("kind") == "start").over(in_order))
        joined = torn.groupBy("batch_date", "file_name", "number").agg(
            F.bool_or("header").alias("header"), F.sort_array(F.collect_list(F.struct("part", "text"))).alias("pieces")
        )
        text = F.array_join(F.transform("pieces", lambda p: p["text"].cast("string")), "\n").cast("binary")
        whole = whole.unionByName(joined.select("batch_date", "file_name", "header", text.alias("text")))
    record = F.col("text").cast("string")
    return whole.select(
        "batch_date", "file_name", F.col("header").alias("first"), F.is_valid_utf8(record).alias("valid"),
        F.when(F.col("header"), F.regexp_replace(record, "^\ufeff", "")).otherwise(record).alias("record"),
    )


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.date32(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["batch_date", "file_name", "part", "kind", "header", "text"]
    )


_WORKBOOK_SCHEMA = "batch_date date, file_name string, header array<string>, cells map<string,string>"


def _workbook_rows(books: DataFrame) -> DataFrame:
    """A row without cells for each workbook (header NULL if damaged), and one for each of its records."""

    def decode(batches):
        schema = pa.schema([("batch_date", pa.date32()), ("file_name", pa.string()), ("header", pa.list_(pa.string())), ("cells", pa.map_(pa.string(), pa.string()))])
        for batch in batches:
            for date, name, content in zip(*(batch[c].to_pylist() for c in ("batch_date", "file_name", "content"))):
                try:
                    header, records = workbook.header_and_records(content)
                    rows = [(date, name, header, None), *((date, name, header, list(cells.items())) for _, cells in records)]
                except workbook.DAMAGED:
                    rows = [(date, name, None, None)]
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at : at + 10_000]), schema)], schema=schema)

    return books.select("batch_date", "file_name", "content").mapInArrow(decode, _WORKBOOK_SCHEMA)


def load_folder(spark: SparkSession, root: str, bronze_root: str, report_root: str) -> None:
    """Land all accepted exports of the folder ``root`` in bronze and store a report on every file.

    Loading the folder again replaces the same rows. The report has
    ``file_name``, ``batch_date``, ``status`` (``landed``,
    ``unsupported_format``, ``damaged_file`` or ``missing_columns``),
    ``missing`` columns and ``rows_read``.
    """
    key = ["batch_date", "file_name"]
    records = _csv_records(_csv_lines(spark, root))
    csv = records.groupBy(*key).agg(
        F.bool_and("valid").alias("valid"), F.max(F.when(F.col("first"), F.col("record"))).alias("header"), F.count_if(~F.col("first")).alias("rows_read")
    )
    books = _workbook_rows(_located(_reader(spark, "binaryFile", WORKBOOK_SUFFIX).load(root).select("content", "_metadata")))
    # decoded once: workbooks are far smaller than their contents unpacked, but costly to read
    books = books.checkpoint(eager=True)
    headers = csv.select(*key, F.when(F.col("valid"), parse_csv_record(F.col("header"))).alias("header"), "rows_read").unionByName(
        books.groupBy(*key).agg(F.first("header").alias("header"), F.count("cells").alias("rows_read"))
    )
    files = export_format_dispatch(folder_files(spark, root)).join(headers, key, "left")
    # a file without a line has no header either, but nothing in it is damaged
    empty = F.col("accepted") & F.col("rows_read").isNull()
    checked = check_headers(files.withColumn("header", F.when(empty, F.array().cast("array<string>")).otherwise(F.col("header"))))
    status = (
        F.when(~F.col("accepted"), F.col("reason")).when(F.col("header").isNull(), F.lit("damaged_file"))
        .when(~F.col("passed"), F.lit("missing_columns")).otherwise(F.lit("landed"))
    )
    report = checked.select(
        "file_name", "batch_date", status.alias("status"), F.when(F.col("header").isNotNull(), F.col("missing")).alias("missing"),
        F.when(F.col("accepted"), F.coalesce("rows_read", F.lit(0))).alias("rows_read"), "header",
    )
    report = report.checkpoint(eager=True)
    landed = report.where("status = 'landed'").select(*key, "header")
    split = records.where("NOT first").join(landed, key).withColumn("fields", parse_csv_record(F.col("record")))
    extra = F.filter(F.arrays_zip("header", "fields"), lambda z: z["header"].isNotNull() & ~z["header"].isin(*SOURCE_COLUMNS))
    csv_rows = split.select(
        *key, *[field_by_header(F.col("header"), F.col("fields"), c).alias(c) for c in SOURCE_COLUMNS],
        F.transform(extra, lambda z: z["header"]).alias("extra_names"), F.transform(extra, lambda z: z["fields"]).alias("extra_values"),
    )
    extra_names = F.filter("header", lambda name: ~name.isin(*SOURCE_COLUMNS))
    book_rows = books.where("cells IS NOT NULL").drop("header").join(landed, key).select(
        *key, *[F.try_element_at("cells", F.lit(c)).alias(c) for c in SOURCE_COLUMNS], extra_names.alias("extra_names"),
        F.transform(extra_names, lambda name: F.try_element_at("cells", name)).alias("extra_values"),
    )
    rows = csv_rows.unionByName(book_rows).select(
        *[null_if_token(c).alias(c) for c in SOURCE_COLUMNS], F.col("batch_date").alias("ingestion_date"), base_name().alias("source_file"),
        F.date_trunc("second", F.current_timestamp()).alias("ingested_at"), "file_name", "extra_names",
        F.transform("extra_values", null_if_token).alias("extra_values"),
    )
    write_bronze(rows, landed.select(F.col("batch_date").alias("ingestion_date"), "file_name"), bronze_root)
    report.drop("header").write.mode("overwrite").parquet(report_root)
