"""Reference SQL for the catalog jobs, written for DuckDB over the tables
registered as views under their own names.

Each constant states what one job returns, independently of how the Spark
job computes it, so the two can be compared row for row. Label columns
(type, classes) are defined once below and shared by the report queries.
"""

from __future__ import annotations

from studyloom.operators.classify import (CLASS_NAMES, DEFAULT_CLASS, DEFAULT_RULES,
                                          QD_EXTENSIONS, QDA_EXTENSIONS)

# White space removed by Python's str.strip(), written for RE2.
_WS = (r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_quote(v) for v in values)


def _label(code):
    return "NULL" if code is None else _quote(f"{code}: {CLASS_NAMES[code]}")


_TIER = (f"CASE WHEN ft IN ({_in_list(QDA_EXTENSIONS)}) THEN 3 "
         f"WHEN ft IN ({_in_list(QD_EXTENSIONS)}) THEN 2 ELSE 1 END")
_TYPE = ("CASE tier WHEN 3 THEN 'QDA_PROJECT' WHEN 2 THEN 'QD_PROJECT' "
         "WHEN 1 THEN 'OTHER_PROJECT' ELSE 'NOT_A_PROJECT' END")


def _rule_case(text: str) -> str:
    whens = []
    for i, rule in enumerate(DEFAULT_RULES, 1):
        hit = " OR ".join(f"strpos({text}, {_quote(p)}) > 0" for p in rule.patterns)
        whens.append(f"WHEN {hit} THEN {i}")
    return "CASE " + " ".join(whens) + " END"


def _rule_labels(which: str) -> str:
    whens = " ".join(f"WHEN {i} THEN {_label(getattr(r, which))}"
                     for i, r in enumerate(DEFAULT_RULES, 1))
    return f"CASE rule_no {whens} END"


def _type_cte(status_expr: str) -> str:
    return f"""
tiers AS (
  SELECT project_id, max({_TIER}) AS tier
  FROM (SELECT project_id, lower({_strip('file_type')}) AS ft FROM files
        WHERE {status_expr} = 'SUCCEEDED')
  GROUP BY project_id
), typed AS (
  SELECT p.id, {_TYPE} AS type FROM projects p LEFT JOIN tiers t ON p.id = t.project_id
)"""


_TEXT_CTE = """
kw AS (
  SELECT project_id, string_agg(keyword, ', ' ORDER BY id) AS keywords
  FROM keywords GROUP BY project_id
), texts AS (
  SELECT p.id, p.title, p.description, kw.keywords,
         lower(coalesce(p.title, '') || ' ' || coalesce(p.description, '') || ' '
               || coalesce(kw.keywords, '')) AS text
  FROM projects p LEFT JOIN kw ON p.id = kw.project_id
)"""

_TOPIC_CTE = _TEXT_CTE + f""", ruled AS (
  SELECT id, {_rule_case('text')} AS rule_no FROM texts
), topics AS (
  SELECT id, CAST(rule_no AS INTEGER) AS rule_no,
         coalesce({_rule_labels('primary')}, {_label(DEFAULT_CLASS)}) AS primary_class,
         {_rule_labels('secondary')} AS secondary_class
  FROM ruled
)"""

# Projects with the three labels; statuses aliased SUCCESS -> SUCCEEDED first.
_CLASSIFIED = ("WITH " + _type_cte("CASE WHEN status = 'SUCCESS' THEN 'SUCCEEDED' ELSE status END")
               + "," + _TOPIC_CTE + """, classified AS (
  SELECT p.*, typed.type, topics.primary_class, topics.secondary_class
  FROM projects p JOIN typed ON p.id = typed.id JOIN topics ON p.id = topics.id
)""")

_CLASS_COUNTS = _CLASSIFIED + """, class_counts AS (
  SELECT c.repository_id, r.name AS repository, c.primary_class, count(*) AS n_projects
  FROM classified c JOIN repositories r ON c.repository_id = r.id
  WHERE c.primary_class IS NOT NULL
  GROUP BY c.repository_id, r.name, c.primary_class
)"""


def _code(c: str) -> str:
    return f"CASE WHEN strpos({c}, ': ') > 0 THEN substr({c}, 1, strpos({c}, ': ') - 1) ELSE '-' END"


def _name(c: str) -> str:
    return f"CASE WHEN strpos({c}, ': ') > 0 THEN substr({c}, strpos({c}, ': ') + 2) ELSE {c} END"


def _shorten(c: str, n: int) -> str:
    return f"CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n}) || '…' ELSE {c} END"


def _pct(n: str, total: str) -> str:
    return f"printf('%.1f', CAST({n} AS DOUBLE) / CAST({total} AS DOUBLE) * 100)"


# ---------------------------------------------------------------------------
# Statistics and export

PROJECT_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_projects FROM projects"

FILE_STATUS_SUMMARY_SQL = """
SELECT status, CAST(row_number() OVER (ORDER BY status) AS BIGINT) AS rank,
       CAST(n AS BIGINT) AS n_files
FROM (SELECT status, count(*) AS n FROM files GROUP BY status)
"""

CATALOG_STATS_SQL = """
SELECT status, CAST(row_number() OVER (ORDER BY status) AS BIGINT) AS rank,
       CAST(n AS BIGINT) AS n_files,
       (SELECT CAST(count(*) AS BIGINT) FROM projects) AS total_projects
FROM (SELECT status, count(*) AS n FROM files GROUP BY status)
"""

EXTENSION_COUNTS_SQL = f"""
SELECT file_type, CAST(row_number() OVER (ORDER BY n DESC, file_type) AS BIGINT) AS rank,
       CAST(n AS BIGINT) AS n_files
FROM (SELECT lower({_strip('file_type')}) AS file_type, count(*) AS n
      FROM files WHERE status = 'SUCCEEDED' GROUP BY 1)
"""

LICENSE_COUNTS_SQL = """
SELECT license, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT project_id) AS BIGINT) AS n_projects
FROM licenses GROUP BY license
"""

_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}"
    for t in ("repositories", "projects", "files", "keywords", "person_role", "licenses"))

TABLE_ROW_COUNTS_SQL = f"""
WITH c AS ({_TABLE_COUNTS})
SELECT table_name, CAST(n AS BIGINT) AS n_rows FROM c
UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT) FROM c
"""

CSV_EXPORT_SQL = f"""
SELECT table_name, CAST(n AS BIGINT) AS rows_written FROM ({_TABLE_COUNTS})
"""

CATALOG_LOAD_SQL = """
SELECT id, name, url FROM repositories
UNION ALL
SELECT * FROM (VALUES (1, 'nada_archive', 'https://catalog.arc-one.example.org'),
                      (2, 'dv_commons', 'https://dv.commons.example.net')) s(id, name, url)
WHERE s.id NOT IN (SELECT id FROM repositories)
"""

# ---------------------------------------------------------------------------
# Quality

NORMALIZE_STATUS_SQL = """
SELECT id, project_id, file_name, file_type,
       CASE WHEN status = 'SUCCESS' THEN 'SUCCEEDED' ELSE status END AS status
FROM files
"""

DEDUP_FILES_SQL = """
SELECT id, project_id, file_name, file_type, status FROM files
QUALIFY row_number() OVER (PARTITION BY project_id, file_name ORDER BY id) = 1
"""

REPAIR_FILES_SQL = """
SELECT id, project_id, file_name, file_type,
       CASE WHEN status = 'SUCCESS' THEN 'SUCCEEDED' ELSE status END AS status
FROM files
QUALIFY row_number() OVER (PARTITION BY project_id, file_name ORDER BY id) = 1
"""

_NOT_NULL = {
    "repositories": ("name", "url"),
    "projects": ("repository_id", "repository_url", "project_url", "title", "download_date",
                 "download_repository_folder", "download_project_folder", "download_method"),
    "files": ("project_id", "file_name", "file_type", "status"),
    "keywords": ("project_id", "keyword"),
    "person_role": ("project_id", "name", "role"),
    "licenses": ("project_id", "license"),
}

_VIOLATIONS = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, id, 'not_null:{c}' AS rule FROM {t} WHERE {c} IS NULL"
     for t, cols in _NOT_NULL.items() for c in cols]
    + ["SELECT 'projects', id, 'download_method' FROM projects "
       "WHERE download_method IS NOT NULL AND download_method NOT IN ('SCRAPING', 'API-CALL')",
       "SELECT 'person_role', id, 'role' FROM person_role WHERE role IS NOT NULL AND role NOT IN "
       "('AUTHOR', 'UPLOADER', 'OWNER', 'CONTRIBUTOR', 'UNKNOWN')"]
    + [f"SELECT '{t}', id, 'duplicate_id' FROM {t} GROUP BY id HAVING count(*) > 1"
       for t in _NOT_NULL])

CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT DISTINCT table_name, CAST(id AS BIGINT) AS id, rule FROM ({_VIOLATIONS})
"""

_ORPHANS = " UNION ALL ".join(
    ["SELECT 'projects' AS table_name, id, repository_id AS parent_id FROM projects "
     "WHERE repository_id NOT IN (SELECT id FROM repositories)"]
    + [f"SELECT '{t}', id, project_id FROM {t} WHERE project_id NOT IN (SELECT id FROM projects)"
       for t in ("files", "keywords", "person_role", "licenses")])

ORPHAN_ROWS_SQL = f"""
SELECT table_name, CAST(id AS BIGINT) AS id, CAST(parent_id AS BIGINT) AS parent_id
FROM ({_ORPHANS})
"""

CATALOG_QUALITY_AUDIT_SQL = f"""
SELECT DISTINCT table_name, CAST(id AS BIGINT) AS id, rule FROM (
  {_VIOLATIONS}
  UNION ALL SELECT table_name, id, 'orphan' FROM ({_ORPHANS})
  UNION ALL SELECT 'files', f.id, 'duplicate_file' FROM files f
    WHERE EXISTS (SELECT 1 FROM files g WHERE g.project_id = f.project_id
                  AND g.file_name = f.file_name AND g.id < f.id)
)
"""

# ---------------------------------------------------------------------------
# Classification

PROJECT_TYPE_SQL = "WITH " + _type_cte("status") + " SELECT id, type FROM typed"

PROJECT_TEXT_SQL = "WITH " + _TEXT_CTE + " SELECT id, title, description, keywords FROM texts"

TOPIC_CLASS_SQL = ("WITH " + _TOPIC_CTE
                   + " SELECT id, rule_no, primary_class, secondary_class FROM topics")

PROJECT_FILE_COUNTS_SQL = """
SELECT p.id, CAST(coalesce(n, 0) AS BIGINT) AS n_files
FROM projects p LEFT JOIN (SELECT project_id, count(*) AS n FROM files GROUP BY project_id) f
  ON p.id = f.project_id
"""

CLASSIFIED_CATALOG_SQL = (_CLASSIFIED
                          + " SELECT id, title, type, primary_class, secondary_class FROM classified")

CLASSIFICATION_TABLE_SQL = _CLASSIFIED + """
SELECT c.id,
       CAST(row_number() OVER (ORDER BY c.repository_id, c.type, c.title, c.id) AS BIGINT) AS rank,
       c.repository_id, c.type AS project_type, c.title AS project_title, c.primary_class,
       c.secondary_class, CAST(coalesce(f.n, 0) AS BIGINT) AS no_project_files
FROM classified c
LEFT JOIN (SELECT project_id, count(*) AS n FROM files GROUP BY project_id) f
  ON c.id = f.project_id
"""

# ---------------------------------------------------------------------------
# Report tables

TYPE_DISTRIBUTION_SQL = _CLASSIFIED + """
SELECT t.type, CAST(t.ord AS INTEGER) AS ord, CAST(count(c.id) AS BIGINT) AS n_projects
FROM (VALUES ('QDA_PROJECT', 1), ('QD_PROJECT', 2), ('OTHER_PROJECT', 3),
             ('NOT_A_PROJECT', 4)) t(type, ord)
LEFT JOIN classified c ON c.type = t.type
GROUP BY t.type, t.ord
"""

REPOSITORY_TYPE_COUNTS_SQL = _CLASSIFIED + """
SELECT repository, type, CAST(row_number() OVER (ORDER BY repository, type) AS BIGINT) AS rank,
       CAST(n AS BIGINT) AS n_projects
FROM (SELECT r.name AS repository, c.type, count(*) AS n
      FROM classified c JOIN repositories r ON c.repository_id = r.id GROUP BY r.name, c.type)
"""

REPOSITORY_CLASS_COUNTS_SQL = _CLASS_COUNTS + """
SELECT repository_id, repository, primary_class, CAST(n_projects AS BIGINT) AS n_projects
FROM class_counts
"""

COMBINED_CLASS_COUNTS_SQL = _CLASS_COUNTS + """
SELECT primary_class, CAST(sum(n_projects) AS BIGINT) AS n_projects
FROM class_counts GROUP BY primary_class
"""

REPOSITORY_CLASS_RANKING_SQL = _CLASS_COUNTS + f"""
SELECT repository_id, rank, {_code('primary_class')} AS code,
       {_shorten(_name('primary_class'), 52)} AS name, CAST(n_projects AS BIGINT) AS n_projects
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY repository_id
                                        ORDER BY n_projects DESC, primary_class) AS BIGINT) AS rank
      FROM class_counts)
WHERE rank <= 20
"""

REPOSITORY_SCORECARD_SQL = _CLASSIFIED + """
SELECT r.id AS repository_id, r.name AS repository,
       CAST(count(c.id) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE c.type = 'QDA_PROJECT') AS BIGINT) AS n_qda,
       CAST(count(*) FILTER (WHERE c.type = 'QD_PROJECT') AS BIGINT) AS n_qd,
       CAST(count(DISTINCT c.primary_class) AS BIGINT) AS n_classes
FROM repositories r LEFT JOIN classified c ON c.repository_id = r.id
GROUP BY r.id, r.name
"""

TYPE_SHARE_SQL = _CLASSIFIED + f"""
SELECT repository_id, type,
       CAST(CASE type WHEN 'QDA_PROJECT' THEN 1 WHEN 'QD_PROJECT' THEN 2
                      WHEN 'OTHER_PROJECT' THEN 3 ELSE 4 END AS INTEGER) AS ord,
       CAST(n AS BIGINT) AS n_projects,
       {_pct('n', 'sum(n) OVER (PARTITION BY repository_id)')} AS pct
FROM (SELECT repository_id, type, count(*) AS n FROM classified
      WHERE repository_id IN (SELECT id FROM repositories) GROUP BY repository_id, type)
"""

TOP_CLASSES_SQL = ("WITH " + _TOPIC_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, primary_class) AS BIGINT) AS rank,
         primary_class, CAST(n AS BIGINT) AS n_projects
  FROM (SELECT primary_class, count(*) AS n FROM topics
        WHERE primary_class IS NOT NULL GROUP BY primary_class))
WHERE rank <= 15
""")

OVERALL_CLASS_RANKING_SQL = _CLASS_COUNTS + f"""
SELECT rank, {_code('primary_class')} AS code, substr({_name('primary_class')}, 1, 48) AS name,
       CAST(n AS BIGINT) AS n_projects,
       {_pct('n', '(SELECT count(*) FROM projects)')} AS pct
FROM (SELECT primary_class, n,
             CAST(row_number() OVER (ORDER BY n DESC, primary_class) AS BIGINT) AS rank
      FROM (SELECT primary_class, sum(n_projects) AS n FROM class_counts GROUP BY primary_class))
WHERE rank <= 15
"""

REPOSITORY_OVERVIEW_SQL = _CLASS_COUNTS + """, top AS (
  SELECT repository_id, primary_class, n_projects FROM class_counts
  QUALIFY row_number() OVER (PARTITION BY repository_id ORDER BY n_projects DESC, primary_class) = 1
)
SELECT r.id AS repository_id, r.name AS repository,
       CAST(count(c.id) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE c.type = 'QDA_PROJECT') AS BIGINT) AS n_qda,
       CAST(count(*) FILTER (WHERE c.type = 'QD_PROJECT') AS BIGINT) AS n_qd,
       CAST(count(*) FILTER (WHERE c.type = 'OTHER_PROJECT') AS BIGINT) AS n_other,
       CAST(count(*) FILTER (WHERE c.type = 'NOT_A_PROJECT') AS BIGINT) AS n_not,
       any_value(top.primary_class) AS top_class,
       CAST(coalesce(any_value(top.n_projects), 0) AS BIGINT) AS top_count
FROM repositories r LEFT JOIN classified c ON c.repository_id = r.id
LEFT JOIN top ON top.repository_id = r.id
GROUP BY r.id, r.name
"""

CLASS_CHART_SERIES_SQL = _CLASS_COUNTS + f""", series AS (
  SELECT repository AS series, repository_id AS sid, primary_class, n_projects FROM class_counts
  UNION ALL
  SELECT 'all', -1, primary_class, sum(n_projects) FROM class_counts GROUP BY primary_class
)
SELECT series, rank, {_shorten(_name('primary_class'), 44)} AS label,
       CAST(n_projects AS BIGINT) AS n_projects, rel
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY sid ORDER BY n_projects DESC, primary_class)
                     AS BIGINT) AS rank,
             CAST(n_projects AS DOUBLE) / max(n_projects) OVER (PARTITION BY sid) AS rel
      FROM series)
WHERE rank <= 20
"""

# ---------------------------------------------------------------------------
# Further catalog checks

DUPLICATE_PROJECTS_SQL = """
SELECT p.project_url, CAST(p.id AS BIGINT) AS id, CAST(d.keep_id AS BIGINT) AS keep_id,
       CAST(d.n AS BIGINT) AS n_copies
FROM projects p JOIN (SELECT project_url, min(id) AS keep_id, count(*) AS n FROM projects
                      GROUP BY project_url HAVING count(*) > 1) d
  ON p.project_url = d.project_url
"""

REPOSITORY_FILE_OUTCOMES_SQL = """
SELECT p.repository_id, r.name AS repository,
       CASE WHEN f.status = 'SUCCESS' THEN 'SUCCEEDED' ELSE f.status END AS status,
       CAST(count(*) AS BIGINT) AS n_files
FROM files f JOIN projects p ON f.project_id = p.id JOIN repositories r ON p.repository_id = r.id
GROUP BY 1, 2, 3
"""
