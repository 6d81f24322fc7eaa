"""String and path expressions that must agree with Python's string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Last extension of the last path segment, as pathlib's ``suffix`` gives it:
# the dot may not start the name, and '.env', 'a.' and 'a' have none.
_EXTENSION = r"[^/]\.([^./]+)/*$"

ELLIPSIS = "…"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (Python ``str.strip``)."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def extension(c: Column | str) -> Column:
    """Lower-case last extension without its dot; '' when there is none."""
    return F.lower(F.regexp_extract(col_of(c), _EXTENSION, 1))


def cut(c: Column | str, n: int) -> Column:
    """First ``n`` code points."""
    return F.substring(col_of(c), 1, n)


def shorten(c: Column | str, n: int, mark: str = ELLIPSIS) -> Column:
    """Cut to ``n`` code points and add ``mark`` when the text was longer."""
    c = col_of(c)
    return F.when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit(mark))).otherwise(c)


def class_code(c: Column | str) -> Column:
    """Code part of '<code>: <name>'; '-' when there is no ': '."""
    c = col_of(c)
    return F.when(F.instr(c, ": ") > 0, F.substring_index(c, ": ", 1)).otherwise(F.lit("-"))


def class_name(c: Column | str) -> Column:
    """Name part of '<code>: <name>'; the whole text when there is no ': '."""
    c = col_of(c)
    return F.when(F.instr(c, ": ") > 0, F.get(F.split(c, ": ", 2), 1)).otherwise(c)


def percent(n: Column | str, total: Column | str) -> Column:
    """n / total * 100 with one decimal, rounding the binary value to nearest."""
    ratio = F.try_divide(col_of(n).cast("double"), col_of(total).cast("double")) * F.lit(100.0)
    return F.format_number(ratio, 1)


def folder_from_doi(c: Column | str) -> Column:
    """Folder name for a DOI: '/' and ':' become '_'."""
    return F.translate(col_of(c), "/:", "__")


def folder_from_url(url: Column | str, domain: str) -> Column:
    """Folder name for a page: the text after the domain, outer slashes removed,
    characters outside [a-zA-Z0-9_-] replaced by '_', 'root' when empty."""
    tail = F.element_at(F.split(col_of(url), _literal_pattern(domain)), -1)
    tail = F.regexp_replace(tail, r"^/+|/+$", "")
    slug = F.regexp_replace(tail, r"[^a-zA-Z0-9_-]", "_")
    return F.when(slug == "", F.lit("root")).otherwise(slug)


def safe_file_name(c: Column | str) -> Column:
    """A file name that is safe as one path segment: separators become '_' and a
    name made only of dots becomes '_'."""
    name = F.translate(col_of(c), "/\\", "__")
    return F.when(name.rlike(r"^\.+$"), F.lit("_")).otherwise(name)


def _literal_pattern(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def literal_pattern(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return _literal_pattern(text)


def display_name(name: Column | str, lookup: dict[str, str] | None = None) -> Column:
    """Name to show for a repository: its entry in ``lookup``, else the name
    with each word capitalised."""
    name = col_of(name)
    fallback = F.initcap(F.translate(name, "_", " "))
    if not lookup:
        return fallback
    names = F.create_map(*[x for k, v in lookup.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, name), fallback)
