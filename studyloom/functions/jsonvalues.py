"""Expressions over JSON bodies of no fixed shape, held as VARIANT values.

A field may be a string, a number, an object or a list depending on the
record, so bodies are parsed once into VARIANT and read with path lookups.
"Truthy" follows Python: null, '', 0, false, [] and {} count as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.text import col_of, strip

# JSON texts of the falsy values (other than numeric zero, tested separately).
_FALSY_JSON = ["null", '""', "false", "[]", "{}"]


def parse(body: Column | str) -> Column:
    """Parse JSON text to VARIANT; NULL when it does not parse."""
    return F.try_parse_json(col_of(body))


def field(v: Column, name: str) -> Column:
    """Member ``name`` of an object (NULL when absent or not an object)."""
    return F.try_variant_get(v, "$['" + name.replace("'", "\\'") + "']", "variant")


def path(v: Column, json_path: str) -> Column:
    return F.try_variant_get(v, json_path, "variant")


def member(v: Column, key: Column) -> Column:
    """Member named by a column value, e.g. an object keyed by a study id."""
    return F.try_element_at(F.try_variant_get(v, "$", "map<string,variant>"), key)


def json_text(v: Column) -> Column:
    return F.to_json(v)


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value; false for SQL NULL."""
    j = F.to_json(v)
    is_zero = j.rlike(r"^-?[0-9]") & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    return F.coalesce(~j.isin(*_FALSY_JSON) & ~is_zero, F.lit(False))


def first_truthy(*values: Column) -> Column:
    """The first truthy value, as VARIANT; NULL when none is."""
    return F.coalesce(*[F.when(truthy(v), v) for v in values])


def is_string(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit('"')), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit("[")), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit("{")), F.lit(False))


def as_text(v: Column) -> Column:
    """A string as itself; any other value as its JSON text; NULL for null."""
    return F.when(F.to_json(v) != "null", F.try_variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    """A number, or a string holding one, as BIGINT; NULL otherwise."""
    text = F.when(is_string(v), F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    return _long_of(text)


def _long_of(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def items(v: Column) -> Column:
    """A list as ARRAY<VARIANT>; any other truthy value as a one-item list."""
    return (F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))
            .when(truthy(v), F.array(v))
            .otherwise(F.array().cast("array<variant>")))


def clean_names(names: Column) -> Column:
    """Strip each name and drop NULL and empty ones, keeping order and repeats."""
    stripped = F.transform(names, lambda x: strip(x))
    return F.filter(stripped, lambda x: x.isNotNull() & (x != ""))


def names_of(v: Column, key: str | None, strings_only: bool = False) -> Column:
    """List items as names: a string item is itself; an object item gives its
    ``key`` member as text. With ``strings_only`` other items are dropped."""
    def one(item: Column) -> Column:
        if strings_only:
            return F.when(is_string(item), F.try_variant_get(item, "$", "string"))
        named = as_text(field(item, key)) if key else F.lit(None).cast("string")
        return F.when(is_object(item), named).otherwise(as_text(item))
    return clean_names(F.transform(items(v), one))


def joined_text(v: Column, sep: str) -> Column:
    """A list joined by ``sep`` (items as text); any other value as text."""
    joined = F.array_join(F.transform(F.try_variant_get(v, "$", "array<variant>"),
                                      lambda x: F.coalesce(as_text(x), F.lit("None"))), sep)
    return F.when(is_array(v), joined).otherwise(as_text(v))


def stage(df, columns: dict) -> "DataFrame":
    """Add columns in their own projection. Parsing and path lookups are not
    cheap, and a column computed once here is read by reference afterwards
    instead of being re-evaluated inside every expression that uses it."""
    return df.select("*", *[c.alias(n) for n, c in columns.items()])


def pick(df, out: str, candidates: list[str]) -> "DataFrame":
    """Add column ``out``: the first truthy of the named VARIANT columns."""
    return stage(df, {out: first_truthy(*[F.col(c) for c in candidates])})
