"""Character references in HTML against the standard library's reading of them."""

from __future__ import annotations

import random
from html import unescape
from html.entities import html5

from pyspark.sql import functions as F

from studyloom.functions.html import decode_entities


def test_references_equal_standard_library(spark):
    names = sorted(html5)
    texts = [f"&{n}" for n in names] + [f"a &{n.rstrip(';')} b" for n in names] + [f"&{n.rstrip(';')}x1;" for n in names]
    numbers = [*range(0, 260), 0xD7FF, 0xD800, 0xDFFF, 0xFDD0, 0xFDEF, 0xFFFD, 0xFFFE, 0x1F600, 0x1FFFF, 0x10FFFD, 0x10FFFF, 0x110000, 10**30]
    texts += [form.format(i) for i in numbers for form in ("&#{};", "&#{}x", "&#x{:x};", "&#X000{:X} ")]
    texts += ["", "no reference", "&", "&&", "&;", "&#;", "&#x;", "&amp;lt;", "AT&amp T &copy 2020 &period; &copyright &notit;", "&" + "a" * 50 + ";", None]
    rng = random.Random(1)
    parts = ["&", "#", ";", "x", "41", "amp", "lt", "not", "in", " ", "é", "\n"]
    texts += ["".join(rng.choices(parts, k=8)) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities(F.col("t")))
    wrong = [(t, got, unescape(t)) for t, got in rows.collect() if t is not None and got != unescape(t)]
    assert wrong == []

