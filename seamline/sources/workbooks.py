"""Order workbooks (XLSX) read as raw rows, in parallel over files.

Spark has no spreadsheet source, so each file is loaded whole with the
``binaryFile`` source and unpacked on the executors in ``mapInPandas``: an
XLSX file is a zip of XML parts, and the first sheet's cells are read with
the standard library. Every cell comes back as text, exactly as the sheet
holds it (numbers in their stored form, so a date cell is its serial day
number); typing is the import's job."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seamline.operators.common import materialize, ship_by_value

ship_by_value(__name__)

# Header text of the order workbook and the column each one becomes.
ORDER_HEADERS = {
    "ITEM PROJECT": "project_name",
    "INSTANSI": "customer_name",
    "TANGGAL PEMESANAN": "order_date",
    "QTY": "qty",
    "HARGA": "price",
    "REALISASI": "realized",
}

RAW_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ORDER_HEADERS.values()],
])

COLUMNS = [*RAW_ROWS.fieldNames(), "problem"]
ROWS_AT_ONCE = 10_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_rows(z: zipfile.ZipFile):
    """(row number, {column index: text}) for every row of the first sheet, one at a time. Rows and
    cells without a reference follow the one before them."""
    strings, number = _shared_strings(z), 0
    tag = f"{{{_NS['m']}}}"
    with z.open(_first_sheet_path(z)) as sheet:
        for _, row in ET.iterparse(sheet):
            if row.tag != f"{tag}row":
                continue
            number = int(row.get("r") or number + 1)
            cells, at = {}, -1
            for c in row.findall("m:c", _NS):
                ref = _REF.match(c.get("r", ""))
                at = _column_index(ref.group(1)) if ref else at + 1
                kind, v = c.get("t"), c.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{tag}t"))
                else:
                    text = None if v is None else (v.text or "")
                if kind == "s" and text is not None:
                    text = strings[int(text)]
                if text is not None:
                    cells[at] = text
            row.clear()
            yield number, cells


def _orders(name: str, content: bytes):
    """The rows of one workbook, or, if any of it can't be read, one row that says why. The file is
    read to its end first, so a damaged one gives no rows at all."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            header = None
            for _, cells in sheet_rows(z):
                header = cells if header is None else header
            where = {ORDER_HEADERS[h.strip()]: i for i, h in (header or {}).items() if h.strip() in ORDER_HEADERS}
            if header and not where:
                raise ValueError("no known column in the first row")
            for number, cells in islice(sheet_rows(z), 1, None):
                yield (name, number, *[cells.get(where.get(c)) for c in ORDER_HEADERS.values()], None)
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, AttributeError, EOFError) as e:
        yield (name, None, *[None] * len(ORDER_HEADERS), f"{type(e).__name__}: {e}")


def _unpack(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = _orders(path.rsplit("/", 1)[-1], bytes(content))
            while part := list(islice(rows, ROWS_AT_ONCE)):
                yield pd.DataFrame(part, columns=COLUMNS, dtype=object)


def parse_order_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the first sheet of every ``*.xlsx`` under ``folder``: file name, row number in
    the sheet (the header is row 1), the six order columns as text, and ``problem``. A file that
    can't be read gives one row with the reason there; one of zero bytes is passed over by Spark. Files are spread over tasks; each is
    parsed row by row on an executor, and Spark hands over a bounded amount of files at once."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_unpack, T.StructType([*RAW_ROWS.fields, T.StructField("problem", T.StringType())]))


def read_order_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all readable workbooks under ``folder``."""
    return parse_order_workbooks(spark, folder).where("problem IS NULL").drop("problem")


def load_order_workbooks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all readable workbooks under ``folder``, and the files set aside with their
    ``problem``. The files are parsed once."""
    parsed = materialize(parse_order_workbooks(spark, folder), "order-workbooks")
    return (parsed.where("problem IS NULL").drop("problem"),
            parsed.where("problem IS NOT NULL").select("source_file", "problem"))


def _cell_xml(col: int, row: int, text: str | None) -> str:
    if text is None:
        return ""
    letters = ""
    n = col + 1
    while n:
        n, r = divmod(n - 1, 26)
        letters = chr(65 + r) + letters
    safe = (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;"))
    return f'<c r="{letters}{row}" t="inlineStr"><is><t xml:space="preserve">{safe}</t></is></c>'


def workbook_bytes(rows: list[tuple[int, list[str | None]]]) -> bytes:
    """A minimal XLSX file whose first sheet holds ``rows`` as text cells,
    each given with its row number (row 1 being the header)."""
    sheet_rows = "".join(
        f'<row r="{n}">' + "".join(_cell_xml(j, n, v) for j, v in enumerate(r)) + "</row>"
        for n, r in rows)
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Orders" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'),
        "xl/worksheets/sheet1.xml": (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{sheet_rows}</sheetData></worksheet>'),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()
