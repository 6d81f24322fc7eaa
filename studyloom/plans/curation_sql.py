"""Reference SQL for the jobs that keep a catalog in order."""

from __future__ import annotations

import sys
from string import ascii_lowercase, ascii_uppercase

from studyloom.operators.classify import QD_EXTENSIONS, QDA_EXTENSIONS
from studyloom.operators.curation import MATERIAL_KINDS
from studyloom.operators.quality import ROLES

_SPACES = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
_UPPER = f"translate(trim(role, '{_SPACES}'), '{ascii_lowercase}', '{ascii_uppercase}')"
_SUCCEEDED = "status IN ('SUCCEEDED', 'SUCCESS')"

ROLE_REPAIR_SQL = f"""
SELECT id, project_id, role, {_UPPER} AS repaired_role FROM person_role
WHERE role NOT IN {ROLES} AND {_UPPER} IN {ROLES}
"""

TYPE_BY_EXTENSION_MIX_SQL = f"""
WITH kinds AS (
  SELECT project_id, trim(lower(coalesce(file_type, '')), '{_SPACES}') AS kind FROM files WHERE {_SUCCEEDED}
), mixes AS (
  SELECT project_id, bool_or(kind IN {QDA_EXTENSIONS}) AS has_qda, bool_or(kind IN {QD_EXTENSIONS}) AS has_qd,
         bool_or(kind NOT IN {QDA_EXTENSIONS + QD_EXTENSIONS}) AS has_other
  FROM kinds GROUP BY project_id
)
SELECT coalesce(has_qda, false) AS has_qda, coalesce(has_qd, false) AS has_qd,
       coalesce(has_other, false) AS has_other,
       CASE WHEN has_qda THEN 'QDA_PROJECT' WHEN has_qd THEN 'QD_PROJECT'
            WHEN has_other THEN 'OTHER_PROJECT' ELSE 'NOT_A_PROJECT' END AS type, count(*) AS n_projects
FROM projects LEFT JOIN mixes ON id = project_id GROUP BY ALL
"""

_NAME = f"translate(file_name, '{ascii_uppercase}', '{ascii_lowercase}')"
_KIND = " ".join("WHEN " + " AND ".join(f"contains({_NAME}, '{w}')" for w in words) + f" THEN '{kind}'"
                 for kind, words in MATERIAL_KINDS)

QUALITATIVE_MATERIALS_SQL = f"""
SELECT * FROM (
  SELECT min(id) AS id, project_id, (SELECT min(title) FROM projects p WHERE p.id = project_id) AS title,
         file_name, CASE {_KIND} END AS kind
  FROM files WHERE {_SUCCEEDED} AND project_id IN (SELECT id FROM projects)
  GROUP BY project_id, file_name
) WHERE kind IS NOT NULL
"""


def _children(table: str, keys: str, value: str = "NULL") -> str:
    """Child rows of merged projects, of equal ones the lowest id."""
    return f"""SELECT m.id AS project_id, {keys}, min({{'id': c.id, 'value': {value}}}).value AS value
      FROM {table} c JOIN merged m ON c.project_id = m.old_id GROUP BY ALL"""


REPAIR_CATALOG_SQL = f"""
WITH merged AS (
  SELECT DISTINCT id AS old_id, project_url,
         CASE WHEN project_url IS NULL THEN id ELSE min(id) OVER (PARTITION BY project_url) END AS id
  FROM projects WHERE repository_id IN (SELECT id FROM repositories)
),
f AS ({_children("files", "file_name", f"CASE WHEN {_SUCCEEDED} THEN 1 ELSE 0 END")}),
k AS ({_children("keywords", "keyword")}),
a AS ({_children("person_role", f"name, CASE WHEN {_UPPER} IN {ROLES} THEN {_UPPER} ELSE role END AS role")}),
l AS ({_children("licenses", "license")})
SELECT id, project_url,
       (SELECT count(*) FROM f WHERE project_id = p.id) AS n_files,
       (SELECT CAST(coalesce(sum(value), 0) AS BIGINT) FROM f WHERE project_id = p.id) AS n_succeeded,
       (SELECT count(*) FROM k WHERE project_id = p.id) AS n_keywords,
       (SELECT count(*) FROM a WHERE project_id = p.id) AS n_persons,
       (SELECT count(*) FROM l WHERE project_id = p.id) AS n_licenses
FROM (SELECT DISTINCT id, project_url FROM merged) p
"""
