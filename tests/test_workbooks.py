"""Workbook folders: first sheets read in parallel, kinds kept, types inferred.

The workbooks are built here by hand from small made-up rows, with the odd parts real files
have: shared and inline strings, rich text runs, skipped cells, blank rows, a custom date
format, the 1904 date system, a second sheet and a stray non-workbook file.
"""

import datetime as dt
import zipfile

from pyspark.sql import types as T

from shopcast.sources.files import load_training_file
from shopcast.sources.workbooks import column_names, read_workbooks, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/"


def build_workbook(path, sheets, strings=(), date1904=False, styles=None):
    """A minimal .xlsx: ``sheets`` is a list of sheet XML bodies (the sheetData content)."""
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    # The second sheet is listed first in the rels file, so order must come from the workbook.
    book = (f'<workbook {NS} {RNS}>{pr}<sheets>'
            + "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
            + "</sheets></workbook>")
    rels = (f"<Relationships {PNS}>"
            + "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}worksheet" Target="/xl/worksheets/s{i}.xml"/>'
                      for i in reversed(range(len(sheets))))
            + "</Relationships>")
    styles = styles or (f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                        '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/>'
                        "</cellXfs></styleSheet>")
    sst = f"<sst {NS}>" + "".join(strings) + "</sst>"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/styles.xml", styles)
        zf.writestr("xl/sharedStrings.xml", sst)
        for i, body in enumerate(sheets):
            zf.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")


STRINGS = ["<si><t>Store</t></si>", "<si><t>Date</t></si>", "<si><t>StateHoliday</t></si>",
           "<si><t>Price</t></si>", "<si><r><t>0</t></r></si>", "<si><r><t>a</t></r><r><t>b</t></r></si>",
           "<si><t>Note</t></si>"]
HEADER = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
          '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>')
# 45658 is 2025-01-01 from 1899-12-30.
FIRST = HEADER + (
    '<row r="2"><c r="A2"><v>1</v></c><c r="B2" s="1"><v>45658</v></c><c r="C2" t="s"><v>4</v></c>'
    '<c r="D2"><v>2</v></c></row>'
    '<row r="3"><c r="A3"><v>2</v></c><c r="C3" t="s"><v>5</v></c><c r="D3"><v>2.5</v></c></row>'
    '<row r="4"></row><row r="5"><c r="A5" t="s"/></row>'
    '<row r="6"><c r="A6"><v>3</v></c><c r="B6" s="1"><v>45659</v></c>'
    '<c r="C6" t="inlineStr"><is><t> x </t></is></c></row>')
OTHER_SHEET = '<row r="1"><c r="A1" t="s"><v>6</v></c></row><row r="2"><c r="A2"><v>99</v></c></row>'


def test_sheet_rows_kinds_and_blank_rows(tmp_path):
    path = tmp_path / "a.xlsx"
    build_workbook(path, [FIRST, OTHER_SHEET], STRINGS)
    rows = list(sheet_rows(path.read_bytes()))
    assert [r for r, _ in rows] == [1, 2, 3, 6]
    assert rows[1][1] == ["n:1", "d:2025-01-01", "s:0", "n:2"]
    assert rows[2][1] == ["n:2", None, "s:ab", "n:2.5"]
    assert rows[3][1] == ["n:3", "d:2025-01-02", "s: x "]


def test_folder_of_workbooks_infers_types(spark, tmp_path):
    build_workbook(tmp_path / "a.xlsx", [FIRST, OTHER_SHEET], STRINGS)
    # Second file: columns in another order, dates in the 1904 system (45658 - 1462 days).
    second = ('<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c>'
              '<c r="C1" t="s"><v>3</v></c><c r="D1" t="s"><v>2</v></c></row>'
              '<row r="2"><c r="A2" s="1"><v>44196</v></c><c r="B2"><v>4</v></c><c r="C2"><v>7</v></c></row>')
    build_workbook(tmp_path / "b.xlsx", [second], STRINGS, date1904=True)
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path))
    assert df.columns == ["Store", "Date", "StateHoliday", "Price"]
    types = dict(df.dtypes)
    assert types == {"Store": "bigint", "Date": "date", "StateHoliday": "string", "Price": "double"}
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, dt.date(2025, 1, 1), "0", 2.0), (2, None, "ab", 2.5),
                    (3, dt.date(2025, 1, 2), " x ", None), (4, dt.date(2025, 1, 1), None, 7.0)]


def test_unnamed_and_repeated_columns_keep_their_cells(spark, tmp_path):
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>3</v></c><c r="D1" t="s"><v>3</v></c></row>'
             '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>2</v></c><c r="C2"><v>3</v></c><c r="D2"><v>4</v></c></row>'
             '<row r="3"><c r="A3"><v>5</v></c><c r="F3"><v>6</v></c></row>')
    build_workbook(tmp_path / "a.xlsx", [sheet], STRINGS)
    df = read_workbooks(spark, str(tmp_path))
    assert df.columns == ["Store", "Unnamed: 1", "Price", "Price.1", "Unnamed: 4", "Unnamed: 5"]
    assert sorted(map(tuple, df.collect())) == [(1, 2, 3, 4, None, None), (5, None, None, None, None, 6)]


def test_names_do_not_collide():
    assert column_names(["a", "a", "a.1", "", "Unnamed: 3", "a"], 7) == [
        "a", "a.2", "a.1", "Unnamed: 3.1", "Unnamed: 3", "a.3", "Unnamed: 6"]


def test_schema_and_loader_by_suffix(spark, tmp_path):
    path = tmp_path / "one.xlsx"
    timed = HEADER + '<row r="2"><c r="A2"><v>5</v></c><c r="B2" s="2"><v>45658.5</v></c></row>'
    build_workbook(path, [timed], STRINGS)
    inferred = read_workbooks(spark, str(path))
    assert dict(inferred.dtypes)["Date"] == "timestamp"
    assert inferred.first()["Date"] == dt.datetime(2025, 1, 1, 12, 0)
    schema = T.StructType([T.StructField("Store", T.IntegerType()), T.StructField("Date", T.DateType()),
                           T.StructField("StateHoliday", T.StringType())])
    loaded = load_training_file(spark, str(path), schema)
    assert loaded.dtypes == [("Store", "int"), ("Date", "date"), ("StateHoliday", "string")]
    assert tuple(loaded.first()) == (5, dt.date(2025, 1, 1), None)
