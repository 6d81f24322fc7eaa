"""Expressions that read links and text from HTML without a tree parser.

Pages are often unclosed or truncated, and scripts hold tag-like strings, so
scripts, styles and comments are removed first; anchors then run from their
opening tag to '</a>', the next '<a', or the end of the page.
"""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.text import col_of, strip

_HIDDEN = (r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)"
           r"|<style\b.*?(?:</style\s*>|$)")
# The rest of a tag after its name; quoted attribute values may hold '>'.
_TO_END = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ANCHOR = r"(?is)<a\b" + _TO_END + r".*?(?:</a\s*>|(?=<a\b)|$)"
_OPEN_TAG = r"(?is)^<a\b" + _TO_END
_TAG = "<(?=[A-Za-z/!?])" + _TO_END
_ATTRIBUTE = r"""[^\s/>="'][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""

def _table(entries: dict[str, str]) -> str:
    return "".join(f"\x02{key}\x01={text}" for key, text in entries.items()) + "\x02"


# Character references as browsers read them: a name of the HTML standard, where some old
# ones need no semicolon and may run into the text after them, or a number.
_NAMED = _table({f"&{name}": text for name, text in html5.items()})
_OPEN_ENDED = "^&(?:" + "|".join(sorted((n for n in html5 if n[-1] != ";"), key=len, reverse=True)) + ")"
# Numbers below 160 that stand for another character, or for none.
_NUMBERED = _table({str(i): unescape(f"&#{i};") for i in range(160) if unescape(f"&#{i};") != chr(i)})
_REFERENCE_OR_TEXT = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)|&|[^&]+"


def visible_html(body: Column | str) -> Column:
    """The page without comments, scripts and styles."""
    return F.regexp_replace(col_of(body), _HIDDEN, "")


def anchors(html: Column) -> Column:
    """All <a> elements of cleaned HTML, in document order, as raw text."""
    return F.regexp_extract_all(html, F.lit(_ANCHOR), 0)


def open_tag(anchor: Column) -> Column:
    return F.regexp_extract(anchor, _OPEN_TAG, 0)


def inner_html(anchor: Column) -> Column:
    body = F.regexp_replace(anchor, _OPEN_TAG, "")
    return F.regexp_replace(body, r"(?is)</a\s*>$", "")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lookup(table: str, key: str) -> str:
    """SQL for the text of ``key`` in a table, or NULL. The table is one string: Spark's
    planner would compare a map of its size entry by entry, many times a query."""
    after = f"split_part({_quoted(table)}, concat('\x02', {key}, '\x01'), 2)"
    return f"substr(nullif(split_part({after}, '\x02', 1), ''), 2)"


# How one piece of text is decoded, as SQL: most jobs decode in many places, and building
# this from columns each time would take longer than many of their queries. Nine digits
# are more than any character's number has.
_NUMBER = "coalesce(cast(conv(regexp_extract(p, '^&#[xX]?0*([0-9A-Fa-f]{0,9})', 1), if(p rlike '^&#[xX]', 16, 10), 10) as bigint), 0)"
_DECODED = f"""p -> case
    when not startswith(p, '&') then p
    when p = '&amp;' then '&'
    when p = '&nbsp;' then '\xa0'
    when p rlike '^&#.' then element_at(transform(array({_NUMBER}), n -> case
        when n > 1114111 or n between 55296 and 57343 then '\ufffd'
        when n between 64976 and 65007 or (n & 65534) = 65534 then ''
        else coalesce({_lookup(_NUMBERED, "cast(n as string)")}, decode(unhex(lpad(hex(n), 8, '0')), 'UTF-32')) end), 1)
    else element_at(transform(array(regexp_extract(p, {_quoted(_OPEN_ENDED)}, 0)), start -> coalesce(
        {_lookup(_NAMED, "p")}, concat({_lookup(_NAMED, "start")}, substr(p, length(start) + 1)), p)), 1) end"""


def decode_entities(c: Column) -> Column:
    """``c`` with its character references read once, as browsers read them. Text without
    an ampersand, which most is, stays as it is."""
    pieces = F.regexp_extract_all(c, F.lit(_REFERENCE_OR_TEXT), 0)
    decoded = F.array_join(F.call_function("transform", pieces, F.expr(_DECODED)), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in an opening tag, the last one if it is repeated;
    NULL when it is absent."""
    pairs = F.regexp_extract_all(F.regexp_replace(tag, r"^<[^\s/>]*", ""), F.lit(_ATTRIBUTE), 0)
    named = F.filter(pairs, lambda pair: pair.rlike(rf"(?i)^{name}(?:\s*=|$)"))
    raw = F.regexp_extract(F.try_element_at(named, F.lit(-1)), r"(?s)^[^=]*=\s*(.*)$", 1)
    return decode_entities(F.regexp_replace(raw, r"""(?s)^(["'])(.*)\1$""", "$2"))


def element_text(fragment: Column) -> Column:
    """Text of an HTML fragment: each text piece decoded and stripped, pieces
    joined with no separator."""
    pieces = F.split(fragment, _TAG)
    return F.array_join(F.transform(pieces, lambda p: strip(decode_entities(p))), "")


def first_element_text(html: Column, tag: str) -> Column:
    """Text of the first ``tag`` element; NULL when there is none."""
    pattern = r"(?is)<" + tag + r"\b" + _TO_END + "(.*?)(?:</" + tag + r"\s*>|$)"
    found = html.rlike(r"(?is)<" + tag + r"\b")
    return F.when(found, element_text(F.regexp_extract(html, pattern, 1)))


def meta_content(html: Column, name: str) -> Column:
    """content of the first <meta name=...> with that name; NULL when absent."""
    tags = F.regexp_extract_all(html, F.lit(r"(?is)<meta\b" + _TO_END), 0)
    named = F.filter(tags, lambda t: F.lower(F.coalesce(attribute(t, "name"), F.lit(""))) == name)
    return attribute(F.get(named, 0), "content")


def origin(url: Column | str) -> Column:
    """Scheme and host of a URL, e.g. 'https://example.org'."""
    return F.regexp_extract(col_of(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def resolve(href: Column, page_url: Column) -> Column:
    """Absolute link: 'http…' unchanged; '/…' after the page's origin; anything
    else after the page URL without trailing slashes and one '/'."""
    return (F.when(F.startswith(href, F.lit("http")), href)
            .when(F.startswith(href, F.lit("/")), F.concat(origin(page_url), href))
            .otherwise(F.concat(F.regexp_replace(page_url, "/+$", ""), F.lit("/"), href)))


def last_segment(c: Column) -> Column:
    return F.element_at(F.split(c, "/"), -1)
