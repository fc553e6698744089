"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the landing tables registered as views under their own
names and is compared with the Spark query of the same name in the tests.
Only queries whose answer plain SQL states without parsing file contents
have one.
"""

DISCOVER_REPORTS = """
WITH rules(report_type, extension, priority, needles) AS (
  VALUES ('aging_summary', 'csv', 1, ['aging', 'summary']),
         ('aging_detail', 'csv', 1, ['aging', 'detail']),
         ('open_invoices', 'csv', 1, ['openinvoices']),
         ('customer_balance_detail', 'csv', 1, ['customerbalancedetail']),
         ('balance_sheet', 'xlsx', 1, ['bs']),
         ('balance_sheet', 'xlsx', 2, ['balance']),
         ('general_ledger', 'xlsx', 1, ['general', 'ledger']),
         ('general_ledger', 'xlsx', 2, ['gl'])
), files AS (
  SELECT tenant_id, as_of_date, path, file_name, lower(file_name) AS name_lc,
         lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) AS extension
  FROM report_files
), matches AS (
  SELECT f.tenant_id, f.as_of_date, r.report_type, f.path, f.file_name, r.priority
  FROM files f JOIN rules r ON f.extension = r.extension
   AND len(list_filter(r.needles, lambda n: contains(f.name_lc, n))) = len(r.needles)
)
SELECT tenant_id, as_of_date, report_type,
       arg_min(path, (priority, file_name::BLOB, path)) AS path,
       arg_min(file_name, (priority, file_name::BLOB, path)) AS file_name
FROM matches GROUP BY tenant_id, as_of_date, report_type
"""

MISSING_REPORTS = f"""
WITH chosen AS ({DISCOVER_REPORTS}),
required(side, report_type) AS (
  VALUES ('ar', 'aging_summary'), ('ar', 'aging_detail'), ('ar', 'open_invoices'),
         ('ar', 'customer_balance_detail'), ('cash', 'balance_sheet'), ('cash', 'general_ledger')
),
snaps AS (SELECT DISTINCT tenant_id, as_of_date FROM report_files)
SELECT s.tenant_id, s.as_of_date, q.side, q.report_type
FROM snaps s CROSS JOIN required q
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.tenant_id = s.tenant_id
                  AND c.as_of_date = s.as_of_date AND c.report_type = q.report_type)
"""

FINGERPRINT_FILES = """
SELECT path, tenant_id, sha256(content) AS sha256,
       CAST(row_number() OVER (PARTITION BY tenant_id, sha256(content) ORDER BY received_at, path) AS INTEGER) AS dup_rank
FROM report_files
"""

REFERENCE_SQL = {
    "discover_reports": DISCOVER_REPORTS,
    "missing_reports": MISSING_REPORTS,
    "fingerprint_files": FINGERPRINT_FILES,
}
