"""Export files: format dispatch, header contract, CSV records and workbook decoding."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from tillstream.sources import exports as X

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _files(spark, files):
    rows = [(n, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 1, i), bytearray(c)) for i, (n, c) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, batch_date date, received_at timestamp, content binary")


def test_dispatch_is_case_sensitive(spark):
    ex = _files(spark, [("a/x.csv", b""), ("a/y.CSV", b""), ("z.xlsx", b""), ("w.json", b"[]"), ("v.xls", b"")])
    got = {r["file_name"]: (r["format"], r["accepted"], r["reason"]) for r in X.export_format_dispatch(ex).collect()}
    assert got == {
        "a/x.csv": ("csv", True, None),
        "a/y.CSV": (None, False, "unsupported_format"),
        "z.xlsx": ("xlsx", True, None),
        "w.json": (None, False, "unsupported_format"),
        "v.xls": (None, False, "unsupported_format"),
    }


def test_csv_records_keep_text_verbatim(spark):
    # Made-up export rows covering quoting, padding, tokens and a reordered, widened header.
    text = (
        "﻿Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Channel\r\n"
        'France,1,00123,"two\r\nlines, ""quoted""",NA,2025-01-01 10:00:00, 2.5 ,\t17850 ,web\r\n'
        "Spain,2,B\\2,,6.0,,N/A,,store\r\n"
    ).encode()
    ex = _files(spark, [("e/r.csv", text), ("e/h.csv", (HEADER + "\n").encode())])
    rows = sorted(X.csv_export_scan(ex).collect(), key=lambda r: (r["file_name"], r["record_number"]))
    assert len(rows) == 2
    first, second = rows
    assert first["record_number"] == 1 and first["Country"] == "France" and first["StockCode"] == "00123"
    assert first["Description"] == 'two\r\nlines, "quoted"' and first["Quantity"] is None
    assert first["UnitPrice"] == " 2.5 " and first["CustomerID"] == "\t17850 "
    assert second["StockCode"] == "B\\2" and second["Description"] is None and second["UnitPrice"] is None


def _sheet_xml(rows):
    cells = []
    for r, row in rows:
        cs = "".join(row)
        cells.append(f'<row r="{r}">{cs}</row>')
    return (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{''.join(cells)}</sheetData></worksheet>"
    )


def make_workbook() -> bytes:
    """A two-sheet workbook whose first listed sheet is stored as sheet2.xml."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country", "RED MUG"]
    sst = f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    header = [f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFGH")]
    data = [
        '<c r="A2" t="inlineStr"><is><t>1001</t></is></c>',
        '<c r="B2" t="inlineStr"><is><t>A1</t></is></c>',
        '<c r="C2" t="s"><v>8</v></c>',
        '<c r="D2"><v>6</v></c>',
        '<c r="E2" s="1"><v>45293.3541666667</v></c>',
        '<c r="F2"><v>2.55</v></c>',
        '<c r="G2"><v>17850</v></c>',
    ]
    data4 = ['<c r="A4" t="inlineStr"><is><t>NA</t></is></c>', '<c r="F4"><v>0.1</v></c>']
    main = _sheet_xml([(1, header), (2, data), (4, data4)])
    notes = _sheet_xml([(1, ['<c r="A1" t="inlineStr"><is><t>notes</t></is></c>'])])
    styles = f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
    workbook = f'<workbook {ns} {rel}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet2.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", notes)
        z.writestr("xl/worksheets/sheet2.xml", main)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_workbook_first_listed_sheet(spark):
    ex = _files(spark, [("b/one.xlsx", make_workbook()), ("b/two.xlsx", make_workbook())])
    rows = sorted(X.workbook_export_scan(ex).collect(), key=lambda r: (r["file_name"], r["record_number"]))
    assert len(rows) == 4
    r1, r3 = rows[0], rows[1]
    assert (r1["record_number"], r1["InvoiceNo"], r1["StockCode"], r1["Description"]) == (1, "1001", "A1", "RED MUG")
    assert (r1["Quantity"], r1["InvoiceDate"], r1["UnitPrice"], r1["CustomerID"]) == ("6", "2024-01-02 08:30:00", "2.55", "17850")
    assert r1["Country"] is None
    assert r3["record_number"] == 3 and r3["InvoiceNo"] is None and r3["UnitPrice"] == "0.1"
    headers = {r["file_name"]: r["header"] for r in X.export_headers(ex).collect()}
    assert headers["b/one.xlsx"][:2] == ["InvoiceNo", "StockCode"]
