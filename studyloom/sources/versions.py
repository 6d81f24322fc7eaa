"""Published versions of a catalog: one pointer switches all of its tables at once.

A version lists the folders that hold each table's rows: those of the version before,
plus what one run added. A run writes its folders first, where no reader looks, and the
list last. So a reader sees the old version or the new one whole, a run that stops half
way leaves nothing but unused folders, and rows that don't change are never copied.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from studyloom.session import folders_in, path_exists
from studyloom.sources.catalog import ALL_SCHEMAS, CATALOG_TABLES, Catalog, table_file, typed

VERSIONED_TABLES = (*CATALOG_TABLES, "manifest")


@dataclass(frozen=True)
class Version:
    """The folders of each table; ``number`` counts published versions from 1."""
    number: int
    folders: dict[str, tuple[str, ...]]

    def with_rows(self, name: str, folder: str) -> Version:
        """This version with the rows of ``folder`` added to a table."""
        return replace(self, folders=self.folders | {name: (*self.folders.get(name, ()), folder)})

    def with_table(self, name: str, folder: str) -> Version:
        """This version with ``folder`` in place of all of a table."""
        return replace(self, folders=self.folders | {name: (folder,)})

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of one table, with its declared columns."""
        rows = spark.createDataFrame([], ALL_SCHEMAS[name])
        folders = self.folders.get(name, ())
        # The first folder may come from elsewhere, with columns of other types; all
        # later ones are written by runs and are read in one scan.
        for part in (folders[:1], folders[1:]):
            if part:
                rows = rows.unionByName(typed(spark.read.parquet(*part), name))
        return rows

    def catalog(self, spark: SparkSession) -> Catalog:
        return Catalog(**{name: self.table(spark, name) for name in CATALOG_TABLES})


def _list(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def _numbers(spark: SparkSession, root: str, complete: bool) -> list[int]:
    return [0, *(int(f.rsplit("/", 1)[1]) for f in folders_in(spark, _list(root))
                 if not complete or path_exists(spark, f"{f}/_SUCCESS"))]


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The newest version published under ``root``, or None."""
    number = max(_numbers(spark, root, complete=True))
    if not number:
        return None
    folders: dict[str, tuple[str, ...]] = {}
    # A few rows: one for each table and run.
    for row in spark.read.parquet(f"{_list(root)}/{number}").orderBy("table_name", "place").collect():
        folders[row["table_name"]] = (*folders.get(row["table_name"], ()), row["folder"])
    return Version(number, folders)


def stored_version(spark: SparkSession, root: str) -> Version:
    """The plain tables under ``root`` as version 0; absent tables have no folder."""
    files = {name: table_file(spark, root, name) for name in VERSIONED_TABLES}
    return Version(0, {name: (path,) for name, path in files.items() if path})


def publish(spark: SparkSession, root: str, version: Version) -> Version:
    """Make ``version`` the current one under ``root``. Fails when another run has
    published since ``version`` was read, since its rows would be lost."""
    if max(_numbers(spark, root, complete=True)) != version.number:
        raise RuntimeError(f"another version was published under {root} after version {version.number}")
    # A list that was left half written keeps its number.
    number = max(_numbers(spark, root, complete=False)) + 1
    rows = [(name, place, folder) for name, folders in version.folders.items() for place, folder in enumerate(folders)]
    listed = spark.createDataFrame(rows, "table_name string, place int, folder string").coalesce(1)
    listed.write.mode("errorifexists").parquet(f"{_list(root)}/{number}")
    return replace(version, number=number)
