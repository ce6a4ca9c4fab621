"""SQL fragments (DuckDB dialect) that state the library's text rules.

They are used to write SQL that states what a query returns, independently
of the DataFrame code: CSV fields by pattern, WS stripping, NA tokens,
request URLs and hosts.
"""

from __future__ import annotations

from trawler.functions.text import NA_TOKENS, WS

FIELD_RE = '(?:"(?:[^"]|"")*"[^,]*|[^,]*)'
QUOTED_RE = '^"((?:[^"]|"")*)"(.*)$'
WS_SQL = "'" + WS + "'"
NA_SQL = "(" + ", ".join("'" + t + "'" for t in NA_TOKENS) + ")"


def unquote(x: str) -> str:
    return (f"(CASE WHEN starts_with({x}, '\"') AND regexp_matches({x}, '{QUOTED_RE}') "
            f"THEN replace(regexp_extract({x}, '{QUOTED_RE}', 1), '\"\"', '\"') "
            f"|| regexp_extract({x}, '{QUOTED_RE}', 2) ELSE {x} END)")


def field(line: str, k: str) -> str:
    """The k-th (1-based) CSV field of ``line``, unquoted; '' when missing."""
    raw = f"regexp_extract({line}, '^(?:{FIELD_RE},){{' || ({k} - 1) || '}}({FIELD_RE})', 1)"
    return unquote(raw)


def has_field(line: str, k: str) -> str:
    return f"regexp_matches({line}, '^(?:{FIELD_RE},){{' || ({k} - 1) || '}}')"


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {NA_SQL} OR trim({x}, {WS_SQL}) = '')"


def request_url(x: str) -> str:
    s = f"regexp_replace(trim({x}, {WS_SQL}), '#.*$', '')"
    scheme = f"regexp_extract({s}, '^([^:/?#]+)://', 1)"
    return f"(CASE WHEN {scheme} = '' THEN {s} ELSE lower({scheme}) || substr({s}, length({scheme}) + 1) END)"


def host(url: str) -> str:
    return f"lower(regexp_extract({url}, '://([^/?#]*)', 1))"


# Every record of every accepted link file: source_file, row_no, link (+ line_no, written_at).
LINK_ROWS_CTE = f"""
lines_ AS (
  SELECT file_path, line_no, min(line) AS line, min(written_at) AS written_at
  FROM link_lines GROUP BY file_path, line_no
),
headers_ AS (
  SELECT file_path, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS h
  FROM lines_ WHERE line_no = 1
),
header_fields_ AS (
  SELECT file_path, k, {field('h', 'k')} AS fld
  FROM headers_, range(1, 200) AS r(k)
  WHERE h <> '' AND {has_field('h', 'k')}
),
link_pos_ AS (
  SELECT file_path, min(k) AS pos FROM header_fields_ WHERE fld = 'link' GROUP BY file_path
),
accepted_ AS (
  SELECT f.file_path, p.pos FROM link_files f JOIN link_pos_ p ON p.file_path = f.file_path
),
records_ AS (
  SELECT l.file_path, l.line_no, l.line, l.written_at, a.pos,
         row_number() OVER (PARTITION BY l.file_path ORDER BY l.line_no) AS row_no
  FROM lines_ l JOIN accepted_ a ON a.file_path = l.file_path
  WHERE l.line_no > 1 AND l.line <> ''
),
link_rows_ AS (
  SELECT file_path AS source_file, row_no, line_no, written_at,
         nullif({field('line', 'pos')}, '') AS link
  FROM records_
),
nonblank_ AS (
  SELECT *, {request_url('link')} AS url FROM link_rows_ WHERE NOT {is_blank('link')}
)"""

# Per URL the server knows: whether attempts 1-3 bring a 200 and after how many.
URL_OUTCOMES_CTE = """
answers_ AS (SELECT url, attempt, min(status) AS status FROM responses GROUP BY url, attempt),
first_ok_ AS (
  SELECT url, min(CASE WHEN status = 200 AND attempt BETWEEN 1 AND 3 THEN attempt END) AS first_ok
  FROM answers_ GROUP BY url
),
outcomes_ AS (
  SELECT f.url, f.first_ok IS NOT NULL AS ok, coalesce(f.first_ok, 3) AS attempts, a.status AS final_status
  FROM first_ok_ f LEFT JOIN answers_ a ON a.url = f.url AND a.attempt = coalesce(f.first_ok, 3)
)"""
