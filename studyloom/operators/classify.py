"""Project labels: a type from downloaded file extensions and a subject class
(ISIC Rev. 5 division) from ordered keyword rules.

Both labels are computed as one aggregate per project joined back to the
projects, never as a per-project lookup, and neither collects a project's
children into one list: a project with millions of files or keywords is
reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.text import literal_pattern, strip

# File extensions (lower case, no dot) of qualitative-data-analysis projects.
QDA_EXTENSIONS = ("atl", "atlproj", "f4", "f4p", "heu", "mx", "mx24", "mx4", "nvivo", "nvp",
                  "qda", "qda1", "qdas", "qde", "qdpx", "qpdx", "transana", "weft")
# File extensions of primary qualitative data.
QD_EXTENSIONS = ("avi", "csv", "doc", "docx", "htm", "html", "jpeg", "jpg", "mov", "mp3", "mp4",
                 "odt", "pdf", "png", "ppt", "pptx", "rtf", "txt", "wav", "xls", "xlsx", "zip")

# Project types in display order.
PROJECT_TYPES = ("QDA_PROJECT", "QD_PROJECT", "OTHER_PROJECT", "NOT_A_PROJECT")

SUCCEEDED = "SUCCEEDED"
DEFAULT_ALIASES = {"SUCCESS": "SUCCEEDED"}

# ISIC Rev. 5 division names by code.
CLASS_NAMES = {
    "01": "Crop and animal production",
    "35": "Electricity, gas, steam and air conditioning supply",
    "36": "Water collection, treatment and supply",
    "55": "Accommodation",
    "64": "Financial service activities",
    "72": "Scientific research and development",
    "73": "Advertising and market research",
    "78": "Employment activities",
    "82": "Office administrative and business support activities",
    "84": "Public administration and defence",
    "85": "Education",
    "86": "Human health activities",
    "88": "Social work activities without accommodation",
    "93": "Sports activities and amusement and recreation activities",
}


@dataclass(frozen=True)
class TopicRule:
    patterns: tuple[str, ...]
    primary: str
    secondary: str | None


# The default subject rules, tried in order; the first rule with any pattern
# as a plain substring of the lower-cased text wins. Leading and trailing
# spaces in patterns are significant.
DEFAULT_RULES = (
    TopicRule(("aids", "alpha network", "antiretroviral", "birth", "cancer", "child health",
               "clinical", "covid", "demographic health", "dhs ", "disease", "epidemic",
               "fertility", "health survey", "hiv", "hospital", "household health",
               "immunization", "incidence", "malaria", "maternal health", "medical",
               "morbidity", "mortality", "nutrition survey", "pandemic", "patient", " tb ",
               "tuberculosis", "vaccine"), "86", "72"),
    TopicRule(("academic", "classroom", "curriculum", "early childhood", "early grade reading",
               "education", "egrs", "grade ", "higher education", "learning", "literacy", "oer",
               "open educational", "reading", "school", "student", "teacher", "training",
               "university"), "85", "72"),
    TopicRule(("earnings", "employment", "job seekers", "labor force", "labor market",
               "labour dynamics", "labour force", "labour market", "lfs ", "lmdsa", "mesebetsi",
               "occupation", "qlfs", "quarterly labour", "self-employed", "unemployment", "wage",
               "workforce"), "78", "84"),
    TopicRule(("agra ", "agricultural", "agriculture", "crop", "farm", "farming", "food security",
               "green revolution", "harvest", "irrigation", "livestock", "rural household",
               "smallholder", "tobacco farmer"), "01", "72"),
    TopicRule(("budget", "consumption", "expenditure", "financial diary", "household expenditure",
               "household income", "ies ", "income", "lcs ", "living conditions", "microfinance",
               "poverty", "remittance"), "64", "88"),
    TopicRule(("census", "community survey", "general household", "ghs ", "household panel",
               "household survey", "living standard", "nids ", "socioeconomic"), "84", "72"),
    TopicRule(("abuse", "corruption", "crime", "gbv", "gender-based violence", "justice", "police",
               "safety", "vcs ", "victim", "victimisation", "victims of crime", "violence"),
              "84", "88"),
    TopicRule(("dels ", "domestic electrical", "electricity", "energy", "fuel", "load survey",
               "renewable", "solar"), "35", None),
    TopicRule(("ecological", "environment", "sanitation", "waste", "water supply"), "36", None),
    TopicRule(("afrobarometer", "all media", "amps ", "attitude", "democracy", "election",
               "market research", "media", "omnibus", "opinion", "political culture",
               "product survey", "sasas", "social attitudes", "social giving"), "73", "84"),
    TopicRule(("domestic tourism", "hotel", "tourism", "travel", "visitor"), "55", "93"),
    TopicRule(("business survey", "enterprise survey", "firm survey", "investment climate",
               "manufacturing", "productivity"), "82", "72"),
    TopicRule(("census", "community survey", "demographic", "migrant", "migration", "population"),
              "84", "72"),
    TopicRule(("disability", "elderly", "orphan", "social development", "social grant",
               "social work", "vulnerable", "welfare"), "88", "84"),
)
DEFAULT_CLASS = "72"


def class_label(code: str | None, names: dict[str, str] = CLASS_NAMES) -> str | None:
    return None if code is None else f"{code}: {names.get(code, '')}"


# ---------------------------------------------------------------------------
# Status aliases

def normalize_status(files: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rewrite status values equal to an alias key (exactly) to its value."""
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    if not aliases:
        return files
    status = F.col("status")
    expr = None
    for key, value in aliases.items():
        expr = (F.when(status == key, F.lit(value)) if expr is None
                else expr.when(status == key, F.lit(value)))
    return files.withColumn("status", expr.otherwise(status))


# ---------------------------------------------------------------------------
# Project type

def _tier(file_type: Column, qda: tuple[str, ...], qd: tuple[str, ...]) -> Column:
    t = strip(F.lower(F.coalesce(file_type, F.lit(""))))
    return F.when(t.isin(*qda), 3).when(t.isin(*qd), 2).otherwise(1)


def type_of_tier(tier: Column) -> Column:
    return (F.when(tier == 3, "QDA_PROJECT").when(tier == 2, "QD_PROJECT")
            .when(tier == 1, "OTHER_PROJECT").otherwise("NOT_A_PROJECT"))


def file_tiers(files: DataFrame, qda=QDA_EXTENSIONS, qd=QD_EXTENSIONS) -> DataFrame:
    """Best extension tier per project over its SUCCEEDED files (3 QDA, 2 QD,
    1 other). Partial aggregation keeps a huge project cheap."""
    return (files.filter(F.col("status") == SUCCEEDED)
            .groupBy("project_id").agg(F.max(_tier(F.col("file_type"), qda, qd)).alias("tier")))


def project_type(projects: DataFrame, files: DataFrame, qda=QDA_EXTENSIONS,
                 qd=QD_EXTENSIONS) -> DataFrame:
    """(id, type) for every projects row; only files with status exactly
    SUCCEEDED count."""
    tiers = file_tiers(files, qda, qd)
    return (projects.select("id")
            .join(tiers, projects["id"] == tiers["project_id"], "left")
            .select("id", type_of_tier(F.col("tier")).alias("type")))


def type_by_extension_mix(projects: DataFrame, files: DataFrame,
                          aliases: dict[str, str] | None = None, qda=QDA_EXTENSIONS,
                          qd=QD_EXTENSIONS) -> DataFrame:
    """Projects per combination of tiers among their downloaded files:
    (has_qda, has_qd, has_other, type, n_projects)."""
    tiers = {"has_qda": 3, "has_qd": 2, "has_other": 1}
    tier = _tier(F.col("file_type"), qda, qd)
    mixes = (normalize_status(files, aliases).filter(F.col("status") == SUCCEEDED)
             .groupBy("project_id").agg(*[F.max(tier == n).alias(name) for name, n in tiers.items()]))
    return (projects.select("id").join(mixes, F.col("id") == F.col("project_id"), "left")
            .groupBy(*[F.coalesce(name, F.lit(False)).alias(name) for name in tiers])
            .agg(F.count(F.lit(1)).alias("n_projects"))
            .select(*tiers, type_of_tier(F.when(F.col("has_qda"), 3).when(F.col("has_qd"), 2)
                                         .when(F.col("has_other"), 1)).alias("type"), "n_projects"))


# ---------------------------------------------------------------------------
# Keyword text

def project_text(projects: DataFrame, keywords: DataFrame) -> DataFrame:
    """(id, title, description, keywords): keyword values in id order joined by
    ', ', NULL when a project has none."""
    joined = (keywords.groupBy("project_id")
              .agg(F.expr("listagg(keyword, ', ') WITHIN GROUP (ORDER BY id)").alias("keywords")))
    return (projects.select("id", "title", "description")
            .join(joined, F.col("id") == F.col("project_id"), "left")
            .select("id", "title", "description", "keywords"))


# ---------------------------------------------------------------------------
# Subject classes

def _rule_no(text: Column, rules) -> Column:
    """1-based number of the first rule with a pattern inside ``text``.

    Each rule is one regular expression of quoted literals, so the whole
    decision is a short CASE that stays inside generated code."""
    expr = None
    for i, rule in enumerate(rules, start=1):
        hit = text.rlike("|".join(literal_pattern(p) for p in rule.patterns))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def _labels(rules, names: dict[str, str]):
    primary = F.create_map(*[x for i, r in enumerate(rules, 1)
                             for x in (F.lit(i), F.lit(class_label(r.primary, names)))])
    secondary = F.create_map(*[x for i, r in enumerate(rules, 1)
                               for x in (F.lit(i), F.lit(class_label(r.secondary, names)))])
    return primary, secondary


def keyword_rules(keywords: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per project: its first keyword (lowest id) and the best rule matched by
    ' ' + any one keyword. Both are partial aggregates."""
    per_keyword = keywords.select(
        "project_id", "id", "keyword",
        _rule_no(F.lower(F.concat(F.lit(" "), F.col("keyword"))), rules).alias("kw_rule"))
    return per_keyword.groupBy("project_id").agg(
        F.min_by("keyword", "id").alias("first_keyword"),
        F.min("kw_rule").alias("kw_rule"))


def with_topic(df: DataFrame, keywords: DataFrame, rules=DEFAULT_RULES,
               names: dict[str, str] = CLASS_NAMES, default: str = DEFAULT_CLASS) -> DataFrame:
    """Add rule_no, primary_class and secondary_class to rows with id, title and
    description, one output row per input row.

    The rules look at text = lower(title + ' ' + description + ' ' + keywords),
    keywords joined by ', ' in id order. When no pattern contains a comma, a
    match can only lie inside the head window (title, description and the
    first keyword) or inside ' ' + one later keyword, because every later
    keyword follows ', '. So each keyword row is matched on its own and the
    per-project minimum rule is a partial aggregate: no project's keywords are
    ever gathered into one string, however many it has.
    """
    rules = tuple(rules)
    if any("," in p for r in rules for p in r.patterns):
        joined = (keywords.groupBy(F.col("project_id").alias("_kid"))
                  .agg(F.expr("listagg(keyword, ', ') WITHIN GROUP (ORDER BY id)").alias("_kws")))
        out = df.join(joined, df["id"] == joined["_kid"], "left")
        text = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                                F.coalesce("description", F.lit("")), F.lit(" "),
                                F.coalesce("_kws", F.lit(""))))
        out = out.withColumn("rule_no", _rule_no(text, rules)).drop("_kid", "_kws")
    else:
        per_project = keyword_rules(keywords, rules).withColumnRenamed("project_id", "_kid")
        out = df.join(per_project, df["id"] == per_project["_kid"], "left")
        head = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                                F.coalesce("description", F.lit("")), F.lit(" "),
                                F.coalesce("first_keyword", F.lit(""))))
        out = (out.withColumn("rule_no", F.least(_rule_no(head, rules), F.col("kw_rule")))
               .drop("_kid", "first_keyword", "kw_rule"))
    primary, secondary = _labels(rules, names)
    rule = F.col("rule_no")
    return (out.withColumn("rule_no", rule.cast("int"))
            .withColumn("primary_class",
                        F.when(rule.isNull(), F.lit(class_label(default, names)))
                        .otherwise(F.element_at(primary, rule)))
            .withColumn("secondary_class",
                        F.when(rule.isNotNull(), F.element_at(secondary, rule))))


def topic_class(projects: DataFrame, keywords: DataFrame, rules=DEFAULT_RULES,
                names: dict[str, str] = CLASS_NAMES, default: str = DEFAULT_CLASS) -> DataFrame:
    """(id, rule_no, primary_class, secondary_class) for every projects row."""
    return (with_topic(projects.select("id", "title", "description"), keywords, rules, names,
                       default)
            .select("id", "rule_no", "primary_class", "secondary_class"))


# ---------------------------------------------------------------------------
# Whole classification

def classify_projects(projects: DataFrame, files: DataFrame, keywords: DataFrame,
                      rules=DEFAULT_RULES, names: dict[str, str] = CLASS_NAMES,
                      qda=QDA_EXTENSIONS, qd=QD_EXTENSIONS,
                      aliases: dict[str, str] | None = None) -> DataFrame:
    """Every projects column plus type, primary_class and secondary_class.

    Status aliases are rewritten first (by default SUCCESS counts as
    SUCCEEDED), then the type and the subject rules are applied. Each label
    comes from one aggregate per project joined to the projects, so every
    projects row yields exactly one output row.
    """
    tiers = file_tiers(normalize_status(files.select("project_id", "file_type", "status"),
                                        aliases), qda, qd).withColumnRenamed("project_id", "_tid")
    typed = (projects.join(tiers, projects["id"] == tiers["_tid"], "left")
             .withColumn("type", type_of_tier(F.col("tier")))
             .drop("_tid", "tier"))
    return with_topic(typed, keywords, rules, names).drop("rule_no")


# ---------------------------------------------------------------------------
# Auditing the subject rules

def _bounded_regex(pattern: str) -> str:
    """A Java regular expression for ``pattern`` not glued to an ASCII letter or
    digit, checked only on a side where the pattern itself starts or ends with
    one (a leading or trailing space is its own boundary)."""
    before = r"(?<![a-z0-9])" if pattern[:1].isalnum() else ""
    after = r"(?![a-z0-9])" if pattern[-1:].isalnum() else ""
    return before + literal_pattern(pattern) + after


def rule_pattern_audit(projects: DataFrame, keywords: DataFrame, rules=DEFAULT_RULES,
                       names: dict[str, str] = CLASS_NAMES) -> DataFrame:
    """Per subject rule and pattern: n_projects, the projects the rule labels
    whose text contains the pattern, and n_inside_word, those among them
    where every occurrence sits inside a longer word (a substring match such
    as 'hiv' in 'archive').

    The text is split as the classifier splits it (title, description and
    first keyword; then each keyword after a space), and each piece is tested
    only against the patterns of its project's winning rule, so a project's
    keywords are never gathered into one string. Only the patterns found in a
    piece become rows, so what is grouped grows with the matches and not with
    the number of patterns."""
    rules = tuple(rules)
    labeled = (topic_class(projects, keywords, rules, names)
               .filter(F.col("rule_no").isNotNull())
               .select("id", "rule_no"))
    first_kw = keywords.groupBy(F.col("project_id").alias("id")).agg(
        F.min_by("keyword", "id").alias("_first"))
    head = projects.join(first_kw, "id", "left").select(
        "id", F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                               F.coalesce("description", F.lit("")), F.lit(" "),
                               F.coalesce("_first", F.lit("")))).alias("text"))
    pieces = head.unionByName(keywords.select(
        F.col("project_id").alias("id"), F.lower(F.concat(F.lit(" "), "keyword")).alias("text")))
    per_rule = F.create_map(*[x for i, r in enumerate(rules, 1) for x in (
        F.lit(i), F.array(*[F.struct(F.lit(p).alias("pattern"),
                                     F.lit(_bounded_regex(p)).alias("bounded"))
                            for p in r.patterns]))])
    found = F.filter(F.element_at(per_rule, F.col("rule_no")),
                     lambda p: F.contains(F.col("text"), p["pattern"]))
    hits = (pieces.join(labeled, "id", "inner")
            .select("id", "rule_no", "text", F.explode(found).alias("_p"))
            .select("id", "rule_no", F.col("_p.pattern").alias("pattern"),
                    F.rlike(F.col("text"), F.col("_p.bounded")).alias("_bounded")))
    per_project = (hits.groupBy("id", "rule_no", "pattern")
                   .agg(F.max("_bounded").alias("_bounded")))
    primary, _ = _labels(rules, names)
    return (per_project.groupBy("rule_no", "pattern")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_projects"),
                 F.count_if(~F.col("_bounded")).cast("bigint").alias("n_inside_word"))
            .select("rule_no", F.element_at(primary, F.col("rule_no")).alias("primary_class"),
                    "pattern", "n_projects", "n_inside_word"))
