"""A text-quality classifier: a sparse ensemble of readable rules.

Decision trees over text statistics propose rules, each the conjunction of the
conditions on one path. A lasso logistic regression keeps few of them with weights.
The result is plain data that becomes one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("chars", "words", "word_length", "distinct_words", "capitals", "digits", "symbols", "marks", "lines")
Condition = tuple[str, str, float]  # statistic, "<=" or ">", limit


def text_statistics(text: Column) -> Column:
    """A struct of :data:`STATISTICS`; a null text counts as empty, where all are 0."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    chars, n_words = F.length(text), F.size(words)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(chars, F.lit(1))
    values = (F.log1p(chars), F.log1p(F.when(F.trim(text) == "", 0).otherwise(n_words)), chars / n_words,
              F.size(F.array_distinct(words)) / n_words, share(r"\p{Lu}"), share("[0-9]"),
              share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"), share("[.,;:!?]"), share("\n"))
    return F.struct(*[F.when(text == "", 0.0).otherwise(v.cast("double")).alias(n) for v, n in zip(values, STATISTICS, strict=True)])


@dataclass
class RuleEnsemble:
    """Weights of rules; the score is the logistic function of their sum."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]] = field(default_factory=list)

    def score(self, statistics: str) -> Column:
        """Between 0 and 1 from the struct column of that name."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(holds(conditions, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...], statistics: str) -> Column:
    met = F.lit(True)
    for name, sign, limit in conditions:
        value = F.col(f"`{statistics}`.{name}")
        met = met & ((value <= limit) if sign == "<=" else (value > limit))
    return met


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path below a root in the printed trees, each once."""
    path: list[Condition] = []
    found: dict[tuple[Condition, ...], None] = {}
    for line in description.splitlines():
        if "Tree" in line:
            path = []
        elif m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            # Trees are indented by four columns, each level below by one.
            del path[len(m[1]) - 4:]
            path.append((STATISTICS[int(m[3])], m[4], float(m[5])))
            found[tuple(sorted(path))] = None
    return list(found)


def fit_rules(labelled: DataFrame, statistics: str = "statistics", label: str = "label", trees: int = 20,
              depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit on all rows of ``labelled``, whose ``label`` is 0 or 1.

    Without rows the score is 0.5 everywhere; with one class only, it is near it."""
    data = labelled.select(F.col(label).cast("double").alias("label"), *[F.col(f"{statistics}.{n}").alias(n) for n in STATISTICS])
    data = data.where("label in (0, 1)").cache()
    try:
        n, ones = data.agg(F.count(F.lit(1)), F.sum("label")).first()
        if not n or ones in (0, n):
            return RuleEnsemble(math.log(((ones or 0) + 0.5) / (n - (ones or 0) + 0.5)))
        vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(data)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
        rules = tree_rules(forest.toDebugString)
        if not rules:
            return RuleEnsemble(math.log(ones / (n - ones)))
        names = [f"rule{i}" for i in range(len(rules))]
        whole = data.select("label", F.struct(*STATISTICS).alias("statistics"))
        marked = whole.select("label", *[holds(r, "statistics").cast("double").alias(n) for r, n in zip(rules, names, strict=True)])
        marked = VectorAssembler(inputCols=names, outputCol="features").transform(marked).select("label", "features").cache()
        try:
            fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=50).fit(marked)
        finally:
            marked.unpersist()
        kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients, strict=True) if w]
        return RuleEnsemble(float(fitted.intercept), kept)
    finally:
        data.unpersist()


def labels_by_id(labels: DataFrame, id_col: str, label_col: str, held_out: Column) -> DataFrame:
    """(id, label) for the ids that may be learned from, one row each: the larger label
    if an id has several; null ids and labels are left out."""
    rows = labels.where(~held_out & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    return rows.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))


def good_documents(docs: DataFrame, model: RuleEnsemble, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``, all columns kept."""
    name = next(n for i in range(99) if (n := "_statistics" + "_" * i) not in docs.columns)
    # Exploding an array of one keeps Spark from computing the statistics for each rule.
    scored = docs.select("*", F.explode(F.array(text_statistics(F.col(text_col)))).alias(name))
    return scored.where(model.score(name) >= threshold).drop(name)
