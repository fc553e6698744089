"""A small landing zone written by the tests.

All names, amounts and files here are made up for the tests; they follow
the layouts of the exports the engine reads (column positions, section
labels, totals) but describe no real company.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

AS_OF = dt.date(2026, 5, 31)
TENANT = "t-one"

# Made-up exports for the tests.
SUMMARY = """,,Current,,1 - 30,,31 - 60,,61 - 90,,> 90,,TOTAL
,Acme  Supply,"1,200.00",,0.00,,450.00,,0.00,,0.00,,"1,650.00"
,"Beta, LLC",0.00,,300.50,,0.00,,75.25,,0.00,,375.75
,Gamma-,0.00,,0.00,,0.00,,0.00,,-125.00,,-125.00
TOTAL,,"1,200.00",,300.50,,450.00,,75.25,,-125.00,,"1,900.75"
"""

DETAIL = """,,,Type,,Date,,Num,,P. O. #,,Name,,Terms,,Due Date,,Aging,,Open Balance
Current,,,,,,,,,,,,,,,,,,,
,,,Invoice,,05/31/2026,,101,,PO-1,,Acme  Supply,,Net 30,,06/30/2026,,,,"1,200.00"
Total Current,,,,,,,,,,,,,,,,,,,"1,200.00"
1 - 30,,,,,,,,,,,,,,,,,,,
,,,Invoice,,05/01/2026,,102,,PO-2,,"Beta, LLC",,"1% 10, Net 30",,05/31/2026,,30,,300.50
Total 1 - 30,,,,,,,,,,,,,,,,,,,300.50
31 - 60,,,,,,,,,,,,,,,,,,,
,,,Invoice,,04/30/2026,,103D,,PO-3,,ACME Supply,,Net 30,,05/30/2026,,31,,450.00
Total 31 - 60,,,,,,,,,,,,,,,,,,,450.00
61 - 90,,,,,,,,,,,,,,,,,,,
,,,Invoice,,03/02/2026,,104,,PO-4,,"Beta, LLC",,Net 30,,04/01/2026,,90,,75.25
Total 61 - 90,,,,,,,,,,,,,,,,,,,75.25
> 90,,,,,,,,,,,,,,,,,,,
,,,General Journal,,01/15/2023,,7,,,,Gamma-,,,,,,,,(125.00)
Total > 90,,,,,,,,,,,,,,,,,,,-125.00
TOTAL,,,,,,,,,,,,,,,,,,,"1,900.75"
"""

OPEN_INVOICES = """,,,,Type,,Date,,Num,,P. O. #,,Terms,,Due Date,,Aging,,Open Balance
,Acme  Supply,,,,,,,,,,,,,,,,,
,,,,Invoice,,05/31/2026,,101,,PO-1,,Net 30,,06/30/2026,,,,"1,200.00"
,Total Acme  Supply,,,,,,,,,,,,,,,,,"1,200.00"
,"Beta, LLC",,,,,,,,,,,,,,,,,
,,,,Invoice,,03/02/2026,,104,,PO-4,,Net 30,,04/01/2026,,90,,75.25
,,,,Invoice,,05/01/2026,,102,,PO-2,,"1% 10, Net 30",,05/31/2026,,30,,300.50
,"Total Beta, LLC",,,,,,,,,,,,,,,,,375.75
,Gamma-,,,,,,,,,,,,,,,,,
,,,,General Journal,,01/15/2023,,7,,,,,,,,,,-125.00
,Total Gamma-,,,,,,,,,,,,,,,,,-125.00
TOTAL,,,,,,,,,,,,,,,,,,"1,450.75"
"""

CBD = """,,,,Type,,,,,,,,,,Balance
,Acme  Supply,,,,,,,,,,,,,
,,,,Invoice,,,,,,,,,,"1,650.00"
,Total Acme  Supply,,,,,,,,,,,,,"1,650.00"
,"Total Beta, LLC",,,,,,,,,,,,,375.75
,Total Café d’Or,,,,,,,,,,,,,
,Total Gamma-,,,,,,,,,,,,,-125.00
TOTAL,,,,,,,,,,,,,,"1,900.75"
"""


def col_letter(idx: int) -> str:
    out = ""
    idx += 1
    while idx:
        idx, rem = divmod(idx - 1, 26)
        out = chr(65 + rem) + out
    return out


def workbook(cells: dict[tuple[int, int], tuple[str, object]], shared: bool = False) -> bytes:
    """A minimal .xlsx: one sheet, inline (or shared) strings, numbers, dates, formulas."""
    strings: list[str] = []
    rows: dict[int, list[str]] = {}
    for (r, c), (kind, value) in sorted(cells.items()):
        ref = f"{col_letter(c)}{r + 1}"
        if kind == "text" and shared:
            strings.append(str(value))
            xml = f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        elif kind == "text":
            xml = f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'
        elif kind == "number":
            xml = f'<c r="{ref}"><v>{value}</v></c>'
        elif kind == "date":
            serial = (value - dt.date(1899, 12, 30)).days
            xml = f'<c r="{ref}" s="1"><v>{serial}</v></c>'
        elif kind == "bool":
            xml = f'<c r="{ref}" t="b"><v>{1 if value else 0}</v></c>'
        else:  # formula with a cached result
            xml = f'<c r="{ref}"><f>{escape(str(value))}</f><v>0</v></c>'
        rows.setdefault(r, []).append(xml)
    sheet = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "_rels/.rels": '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"/>',
        "xl/workbook.xml": f'<?xml version="1.0"?><workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<?xml version="1.0"?><styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<?xml version="1.0"?><worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>',
    }
    if shared:
        sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
        parts["xl/sharedStrings.xml"] = f'<?xml version="1.0"?><sst {ns}>{sst}</sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def balance_sheet(overrides: dict | None = None) -> bytes:
    cells = {
        (0, 3): ("text", "May 31, 26"),
        (1, 2): ("text", "Checking/Savings"),
        (2, 3): ("text", "10000 · Main"), (2, 5): ("number", "1150.25"),
        (3, 3): ("text", "10050 - Reserve"), (3, 5): ("text", "$2,000.00"),
        (4, 3): ("text", "10100 · Wages"), (4, 5): ("number", "40"),
        (5, 3): ("text", "10200 · Till"), (5, 5): ("number", "25"),
        (6, 2): ("text", "Total Checking/Savings"), (6, 5): ("formula", "SUM(F3:F6)"),
        (7, 2): ("text", "Other Current Assets"),
        (8, 3): ("text", "11000 · Receivables"), (8, 5): ("number", "1800"),
        (9, 3): ("text", "12000 · In transit"), (9, 5): ("number", "60.6"),
    }
    cells.update(overrides or {})
    return workbook({k: v for k, v in cells.items() if v is not None})


def general_ledger(overrides: dict | None = None) -> bytes:
    cells = {
        (0, 1): ("text", "Made-up Test Co."),
        (1, 1): ("text", "10000 · Main"), (1, 21): ("number", "1000"),
        (2, 7): ("text", "Deposit"), (2, 9): ("date", dt.date(2026, 5, 4)), (2, 13): ("text", "Payer A"), (2, 19): ("number", "200.25"), (2, 21): ("formula", "V2+T3"),
        (3, 7): ("text", "Check"), (3, 9): ("date", dt.date(2026, 5, 9)), (3, 13): ("text", "Payee B"), (3, 19): ("number", "-50"), (3, 21): ("formula", "V3+T4"),
        (4, 7): ("text", "Check"), (4, 19): ("text", "9.99"), (4, 21): ("formula", "V4+T5"),
        (5, 1): ("text", "Total 10000 · Main"), (5, 19): ("formula", "SUM(T3:T5)"), (5, 21): ("formula", "V5"),
        (6, 7): ("text", "Deposit"), (6, 19): ("number", "5"),
        (7, 1): ("text", "10050 - Reserve"), (7, 21): ("number", "2000"),
        (8, 1): ("text", "10100 · Wages"),
        (9, 7): ("text", "Transfer"), (9, 19): ("number", "40"), (9, 21): ("formula", "V9+T10"),
        (10, 1): ("text", "40000 · Sales"), (10, 21): ("number", "0"),
        (11, 7): ("text", "Invoice"), (11, 19): ("number", "-300"), (11, 21): ("formula", "V11+T12"),
    }
    cells.update(overrides or {})
    return workbook({k: v for k, v in cells.items() if v is not None})


def file_row(tenant, as_of, name, content: bytes, received: dt.datetime):
    return {
        "path": f"landing/tenant_id={tenant}/as_of_date={as_of.isoformat()}/{name}",
        "tenant_id": tenant,
        "as_of_date": as_of,
        "file_name": name,
        "received_at": received,
        "size_bytes": len(content),
        "content": content,
    }


def snapshot_files(tenant=TENANT, as_of=AS_OF, detail=DETAIL, summary=SUMMARY, oi=OPEN_INVOICES, cbd=CBD,
                   bs: bytes | None = None, gl: bytes | None = None, cash: bool = True, day: int = 2):
    received = dt.datetime.combine(as_of, dt.time(9)) + dt.timedelta(days=day)
    stamp = as_of.isoformat()
    rows = [
        file_row(tenant, as_of, f"x_AR-Aging-Summary_{stamp}.csv", summary.encode("utf-8"), received),
        file_row(tenant, as_of, f"x_AR-Aging-Detail_{stamp}.csv", detail.replace("\n", "\r\n").encode("utf-8"), received),
        file_row(tenant, as_of, f"x_OpenInvoices_{stamp}.csv", oi.encode("utf-8"), received),
        file_row(tenant, as_of, f"x_CustomerBalanceDetail_{stamp}.csv", cbd.encode("cp1252"), received),
    ]
    if cash:
        rows.append(file_row(tenant, as_of, f"x BS {stamp}.xlsx", bs or balance_sheet(), received))
        rows.append(file_row(tenant, as_of, f"x General Ledger {stamp}.xlsx", gl or general_ledger(), received))
    return rows


def write_landing(folder: str, rows: list[dict], tenants: list[str] | None = None, resent: list[dict] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    files_schema = pa.schema([
        ("path", pa.string()), ("tenant_id", pa.string()), ("as_of_date", pa.date32()), ("file_name", pa.string()),
        ("received_at", pa.timestamp("us")), ("size_bytes", pa.int64()), ("content", pa.binary()),
    ])
    pq.write_table(pa.Table.from_pylist(rows, files_schema), f"{folder}/report_files.parquet")
    if resent is not None:
        pq.write_table(pa.Table.from_pylist(resent, files_schema), f"{folder}/resent_files.parquet")
    tenants = tenants or sorted({r["tenant_id"] for r in rows})
    pq.write_table(pa.Table.from_pylist(
        [{"tenant_id": t, "company_name": t.upper(), "onboarded_at": dt.datetime(2024, 1, 1), "time_zone": None} for t in tenants],
        pa.schema([("tenant_id", pa.string()), ("company_name", pa.string()), ("onboarded_at", pa.timestamp("us")), ("time_zone", pa.string())]),
    ), f"{folder}/tenant_directory.parquet")
    roles = [("10000", "cash"), ("10050", "cash"), ("10100", "cash"), ("10200", "petty"), ("12000", "undeposited"), ("11000", "ar")]
    pq.write_table(pa.table({"account_number": [r[0] for r in roles], "account_role": [r[1] for r in roles]}), f"{folder}/account_roles.parquet")
    rules = [("Invoice", "positive"), ("Payment", "negative"), ("Discount", "negative"), ("Credit Memo", "negative"), ("General Journal", "either")]
    pq.write_table(pa.table({"txn_type": [r[0] for r in rules], "allowed_sign": [r[1] for r in rules]}), f"{folder}/txn_rules.parquet")
    return folder
