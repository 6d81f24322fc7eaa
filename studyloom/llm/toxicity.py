"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, report). Small transducers for
passive threats ("you will be shot"), negation, reported speech and targets are composed
into one machine that reads each clause and says what it found: an insult, one aimed at
somebody, a threat against somebody, or an insult that is denied or only quoted. The insult lexicon and the weight
of each kind of clause are learned from labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("insult", "aimed", "threat", "denied", "quoted")
# Words of each symbol in English, German, French and Spanish.
SYMBOLS = {
    "insult": "idiot moron imbecile scumbag asshole bastard bitch arschloch connard connasse salaud gilipollas pendejo cabrón",
    "threat": "kill hurt murder shoot stab strangle töten umbringen schlagen tuer frapper matar golpear",
    "target": "you your you're they them he she him her du dich dir ihr euch sie tu te toi vous ils elle elles tú usted ustedes ellos ellas",
    "not": "not never isn't aren't no nicht kein keine nie pas jamais ni nunca",
    "will": "will shall should must deserve deserves gonna ought vas va allez devrais devrait devriez deberías debería deben",
    "be": "be get être ser",
    "becomes": "wirst werdet sollst solltest solltet gehörst serás seréis",
    "harmed": "killed murdered shot stabbed strangled beaten hanged getötet erschossen umgebracht erstochen tué tuée abattu abattue asesinado asesinada fusilado",
    "said": "said says wrote called claims quote sagte schrieb nannte dit écrit dijo escribió llamó",
}
PLAIN = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
TOKENS = re.compile(r"([^\W\d_]+(?:'[^\W\d_]+)?)|[.!?;,\n]")
NEGATION_REACH = 3
WILL_REACH = 2

Machine = dict[tuple, tuple]  # (state, symbol) -> (state, symbol); states start at 0


def passive_threats() -> Machine:
    """What will or should be done to somebody is a doom; what was done is a plain word.

    States count down from "will" to the "be" that must follow soon; after "be", the
    next word decides. A "not" between them is passed on and changes no state."""
    arcs: Machine = {}
    for state in (*range(WILL_REACH + 1), "be"):
        left = 0 if state == "be" else max(state - 1, 0)
        for symbol in ("insult", "threat", "target", "said", "word"):
            arcs[state, symbol] = (left, symbol)
        arcs[state, "harmed"] = (0, "doom" if state == "be" else "word")
        arcs[state, "be"] = ("be" if state else 0, "word")
        arcs[state, "will"], arcs[state, "becomes"] = (WILL_REACH, "word"), ("be", "word")
        arcs[state, "not"] = (state, "not")
        arcs[state, "pause"], arcs[state, "end"] = (0, "pause"), (0, "end")
    return arcs


def negation() -> Machine:
    """Insults and threats within three words after a negation are denied; a comma ends
    its reach."""
    arcs: Machine = {}
    for left in range(NEGATION_REACH + 1):
        for symbol in ("insult", "threat", "doom", "target", "said", "word"):
            denied = left and symbol in ("insult", "threat", "doom")
            arcs[left, symbol] = (max(left - 1, 0), "denied" if denied else symbol)
        arcs[left, "not"], arcs[left, "pause"], arcs[left, "end"] = (NEGATION_REACH, "word"), (0, "word"), (0, "end")
    return arcs


def reported_speech() -> Machine:
    """Insults and threats after a verb of saying are quoted."""
    arcs: Machine = {}
    for open_quote in (0, 1):
        for symbol in ("insult", "threat", "doom", "denied", "target", "word"):
            quoted = open_quote and symbol in ("insult", "threat", "doom")
            arcs[open_quote, symbol] = (open_quote, "quoted" if quoted else symbol)
        arcs[open_quote, "said"], arcs[open_quote, "end"] = (1, "word"), (0, "end")
    return arcs


def targets() -> Machine:
    """An insult after a target is aimed; a threat counts once its target follows, a
    doom if its target stands before it."""
    arcs: Machine = {}
    for state in (0, 1, 2):  # nothing yet, a target, a threat without a target
        for symbol in ("denied", "quoted", "word"):
            arcs[state, symbol] = (state, symbol)
        arcs[state, "insult"] = (state, "aimed" if state == 1 else "insult")
        arcs[state, "threat"] = (2, "word")
        arcs[state, "doom"] = (state, "threat" if state == 1 else "word")
        arcs[state, "target"] = (1, "threat" if state == 2 else "word")
        arcs[state, "end"] = (0, "end")
    return arcs


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that gives ``second`` what ``first`` writes."""
    arcs: Machine = {}
    for (a, symbol), (a_next, between) in first.items():
        for b in {state for state, _ in second}:
            b_next, out = second[b, between]
            arcs[(a, b), symbol] = ((a_next, b_next), out)
    return arcs


GRAMMAR = compose(compose(compose(passive_threats(), negation()), reported_speech()), targets())
START = (((0, 0), 0), 0)


class Lexicon(dict):
    """Symbols of words; words that start with a learned stem are insults."""

    def __init__(self, stems: list[str]):
        super().__init__(PLAIN)
        # A stem ending in "$" is a whole word.
        self.stems, self.longest = set(stems), max(map(len, stems), default=0)

    def __missing__(self, word: str) -> str:
        if len(self) > 500_000:
            self.clear()
            self.update(PLAIN)
        whole = word + "$"
        hit = any(whole[:i] in self.stems for i in range(1, min(len(whole), self.longest) + 1))
        symbol = self[word] = "insult" if hit else "word"
        return symbol

    def __reduce__(self):
        return Lexicon, (sorted(self.stems),)


def clause_counts(text: str | None, lexicon: Lexicon) -> list[int]:
    """How many clauses of ``text`` hold each of :data:`KINDS`."""
    text = (text or "").lower()
    found = set(map(lexicon.__getitem__, WORDS.findall(text)))
    if not found & {"insult", "threat", "harmed"}:
        return [0] * len(KINDS)
    counts: Counter = Counter()
    state, clause = START, set()
    for match in TOKENS.finditer(text):
        symbol = lexicon[match[1]] if match[1] else "pause" if match[0] == "," else "end"
        state, out = GRAMMAR[state, symbol]
        if out == "end":
            counts.update(clause)
            clause = set()
        else:
            clause.add(out)
    counts.update(clause)
    return [counts[kind] for kind in KINDS]


def learned_stems(labelled: DataFrame, text_col: str, label_col: str, purity: float = 0.95,
                  support: float = 0.01, at_least: int = 5) -> list[str]:
    """Word beginnings that almost only texts with label 1 use.

    Uses before the same next word count once, so copies of one text don't make its
    rare words stems. A stem needs uses in proportion to these texts, which bounds how
    many there are. Of nested stems the longest that keeps nearly all uses is taken."""
    toxic = labelled.where(F.col(label_col) == 1).count()
    every = labelled.select(F.col(label_col).alias("label"), F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), 0).alias("words"))
    uses = every.where(F.size("words") > 0).select("label", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", F.lit(2), F.size("words")).alias("next"))).alias("use"))
    words = uses.select("label", "use.*").toDF("label", "word", "next").distinct()
    words = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    marked = F.concat("word", F.lit("$"))
    beginnings = words.where(F.length("word") > 2).select("toxic", "all", F.explode(F.transform(
        F.sequence(F.lit(3), F.least(F.length(marked), F.lit(16))), lambda n: F.substring(marked, F.lit(1), n))).alias("stem"))
    stems = beginnings.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).where(
        (F.col("toxic") >= max(at_least, support * toxic)) & (F.col("toxic") >= purity * F.col("all")))
    uses = {r["stem"]: r["toxic"] for r in stems.collect()}
    chosen = []
    for stem in (s for s in uses if s[:-1] not in uses):
        while longer := [s for s in uses if len(s) == len(stem) + 1 and s.startswith(stem) and uses[s] >= 0.9 * uses[stem]]:
            stem = longer[0]
        chosen.append(stem)
    return sorted(chosen)


def with_clause_counts(docs: DataFrame, stems: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, one count per kind of clause) for every row."""
    lexicon = Lexicon(stems)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [clause_counts(text.as_py(), lexicon) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), *[pa.array([r[i] for r in rows], pa.int32()) for i in range(len(KINDS))]],
                                  ["id", *KINDS])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, " + ", ".join(f"{kind} int" for kind in KINDS))


def features() -> list[Column]:
    """For each kind of clause, whether there is one and how many there are."""
    return [column for kind in KINDS for column in (
        (F.col(kind) > 0).cast("double").alias(f"any_{kind}"), F.log1p(kind).alias(f"many_{kind}"))]


def clause_weights(labelled: DataFrame, label_col: str = "label") -> tuple[float, list[float]]:
    """Intercept and a weight per feature; without both labels, fixed ones by which an
    insult or threat is toxic and a denied or quoted one is not."""
    data = labelled.select(F.col(label_col).cast("double").alias("label"), *features())
    n, ones = data.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or ones in (0, n):
        return -3.0, [5.0, 0.5, 6.0, 0.5, 6.0, 0.5, 0.5, 0.0, 1.0, 0.0]
    vectors = VectorAssembler(inputCols=data.columns[1:], outputCol="features").transform(data)
    model = LogisticRegression(regParam=0.0001, maxIter=50).fit(vectors.select("label", "features"))
    return float(model.intercept), [float(w) for w in model.coefficients]


def toxicity_score(weights: tuple[float, list[float]]) -> Column:
    """Between 0 and 1, from the clause counts."""
    intercept, each = weights
    total = F.lit(intercept)
    for weight, value in zip(each, features(), strict=True):
        total = total + F.lit(weight) * value
    return 1 / (1 + F.exp(-total))
