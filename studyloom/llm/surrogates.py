"""Personal data replaced by keyed surrogates of the same type and format.

An entity (email or street address, phone, payment card, account or social security
number, date of birth, IP address, credential, or a name after a title or with a common
first name) always gets the same surrogate under one key, in every document and spelling,
and two entities never share one. Names keep gender and script; numbers and credentials
keep their layout; card and account numbers stay valid, and dates keep their distances.
A name found once is replaced in the whole text, also where it stands alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.workfolder import WorkFolder

MALE = "Mr|Herr|Señor|Sr|Monsieur|Господин|Κύριος"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Señorita|Sra|Madame|Mme|Mademoiselle|Mlle|Госпожа|Κυρία|Dra|Profa|Professorin|Professora|Doctora|Καθηγήτρια"
ACADEMIC = "Dr|Prof|Doctor|Professor|Doktor|Docteur|Professeur|Dott|Доктор|Профессор|Δρ|Καθηγητής"
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{ACADEMIC})\.? ){{1,4}}"
PARTICLES = "van|von|der|den|de|del|della|di|da|dos|das|du|la|le|ten|ter|zu|zur|af|av|bin|ibn|al|el"
# Common first names that are hardly ever other words or places.
FEMALE_NAMES = ("Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Lisa|Nancy|Sandra|Ashley|Emily|Michelle|"
                "Amanda|Melissa|Deborah|Stephanie|Rebecca|Laura|Helen|Anna|Maria|Julia|Katharina|Ursula|Monika|Petra|Sabine|Claudia|"
                "Nicole|Marie|Nathalie|Isabelle|Sylvie|Carmen|Ana|Lucía|Elena|Анна|Мария|Елена|Ольга|Μαρία|Ελένη")
MALE_NAMES = ("James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Steven|Paul|Andrew|"
              "Kenneth|Kevin|Brian|Timothy|Peter|Hans|Klaus|Jürgen|Wolfgang|Stefan|Andreas|Michel|Philippe|Nicolas|"
              "Pierre|Carlos|José|Antonio|Manuel|Miguel|Иван|Сергей|Александр|Γιώργος|Νίκος")
# Capitalised words that follow "Dr.", "Sr", "Miss" or a first name without being a surname.
OTHER_WORDS = ("The|This|That|These|Those|There|Then|It|Its|In|On|At|An|And|But|We|Our|He|She|They|You|If|For|From|To|With|As|When|What|"
               "Software|Hardware|Data|Systems?|Engineer|Developer|Manager|Director|Analyst|Product|Project|Sales|Marketing|"
               "Universe|World|America|Street|Road|Avenue|Park|County|City|Bay|Island|University|College|School|Church|Airport|Station|"
               "Der|Die|Das|Ein|Eine|Le|La|Les|Un|Une|El|Los|Las")
# Smith, Smith-Jones, O'Brien or an initial, with the particles before it; not the 's after it.
NAME = (rf"(?:(?:{PARTICLES}) ){{0,3}}(?!(?:{OTHER_WORDS})(?!\p{{L}}))\p{{Lu}}(?:\.(?= \p{{Lu}}\p{{L}})|"
        r"(?:\p{L}|['’]\p{L}{2}|-\p{Lu}\p{L})(?:\p{L}|['’]\p{L}{2}|-\p{Lu}\p{L})*+)")
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    # A secret holds a digit or stands in quotes; other words are names in code or text.
    "credential": (r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}(?:[\"']|(?=[A-Za-z+/_-]{0,99}\d))[A-Za-z0-9+/_-]{6,}|"
                   r"AKIA[0-9A-Z]{16}\b"),
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "birth": (r"(?i:born(?: on)?|date of birth|birth date|dob|geboren(?: am)?|geburtsdatum|née? le|date de naissance|nacid[oa] el|fecha de nacimiento)"
              r":? (?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"),
    "ssn": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": rf"(?<!\.)(?<!(?i:version|release|v\.|ver\.|v) ){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)",
    "card": r"(?:\d{4}[ -]?){3}\d{1,7}(?!\d)",
    "phone": r"(?<![_.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)",
    "street": (r"(?!(?:19|20)\d\d )\d{1,5} (?:\p{Lu}\p{L}+ ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court)(?!\p{L})|"
               r"(?<!\p{L})\p{Lu}\p{Ll}{2,30}(?:straße|strasse|gasse|allee) \d{1,4}[a-z]?(?![\p{L}\d])"),
    "name": (rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{TITLES}{NAME}(?: {NAME}){{0,9}}|"
             rf"(?:{FEMALE_NAMES}|{MALE_NAMES})(?: {NAME}){{0,3}} {NAME}(?<!\.))"),
}
# Entities start where a word does and numbers with a digit, plus sign or bracket,
# which rules out most places at once.
NUMBERS = "|".join(PATTERNS[kind] for kind in ("ssn", "ip", "card", "phone", "street"))
WORDS = "|".join(PATTERNS[kind] for kind in ("email", "credential", "iban", "birth", "street", "name"))
ENTITY = rf"(?<![A-Za-z0-9])(?:(?=[\d+(])(?:{NUMBERS})|{WORDS})"
DATE_LAYOUTS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
# Blocks of letters whose initials are exchanged with each other: Latin, Greek, Cyrillic.
LETTER_BLOCKS = ((0x61, 0x7B), (0xDF, 0x250), (0x370, 0x400), (0x400, 0x530))
# Syllables and endings of invented names, by script.
SYLLABLES = {"latin": "ba,be,da,do,fe,ga,ka,la,le,ma,mi,na,ne,pa,ra,ri,sa,so,ta,ve",
             "cyrillic": "ба,бе,да,до,фе,га,ка,ла,ле,ма,ми,на,не,па,ра,ри,са,со,та,ве",
             "greek": "βα,βε,δα,δο,φε,γα,κα,λα,λε,μα,μι,να,νε,πα,ρα,ρι,σα,σο,τα,βε"}
ENDINGS = {"latin": {"f": "lina", "m": "ron", "surname": "sen"},
           "cyrillic": {"f": "лина", "m": "рон", "surname": "нов"},
           "greek": {"f": "λίνα", "m": "ρων", "surname": "ίδη"}}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def once_a_row(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that later steps read instead of computing it again, as
    Spark does not merge projections across an explode."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def kind_of(entity: Column) -> Column:
    """The first pattern that the whole entity matches."""
    kinds = F.when(F.lit(False), "")
    for name, pattern in PATTERNS.items():
        kinds = kinds.when(entity.rlike(f"^(?:{pattern})$"), name)
    return kinds


def drawn(seed: Column, place: Column | int, among: int) -> Column:
    """A number from 0 to among - 1 that the keyed seed decides for one place."""
    return F.pmod(F.xxhash64(seed, F.lit(place).cast("int") if isinstance(place, int) else place.cast("int")), F.lit(among)).cast("int")


def joined(size: Column, each) -> Column:
    """The strings ``each(i)`` for i from 1 to ``size``, joined."""
    return F.when(size > 0, F.array_join(F.transform(F.sequence(F.lit(1), size), each), "")).otherwise("")


def same_layout(text: Column, seed: Column) -> Column:
    """Letters and digits redrawn in their class, other characters kept."""
    def redraw(i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        return (F.when(char.rlike("[0-9]"), drawn(seed, i, 10).cast("string"))
                .when(char.rlike("[a-z]"), F.char(drawn(seed, i, 26) + 97))
                .when(char.rlike("[A-Z]"), F.char(drawn(seed, i, 26) + 65)).otherwise(char))
    return joined(F.length(text), redraw)


def new_digits(digits: Column, seed: Column) -> Column:
    """As many digits, the first not 0 or 1."""
    return joined(F.length(digits), lambda i: F.when(i == 1, drawn(seed, i, 8) + 2).otherwise(drawn(seed, i, 10)).cast("string"))


def card_total(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of 10 for a valid card number."""
    size = F.length(digits)

    def weighed(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when((size - i) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), size), weighed), F.lit(0), lambda a, b: a + b)


def new_card(digits: Column, seed: Column) -> Column:
    """As many digits with the same first one and a valid check digit."""
    body = F.concat(F.substring(digits, 1, 1), joined(F.length(digits) - 2, lambda i: drawn(seed, i, 10).cast("string")))
    return F.concat(body, F.pmod(-card_total(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def account_remainder(account: Column) -> Column:
    """The number that an IBAN stands for, modulo 97; 1 for a valid one."""
    characters = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4)), "")
    return F.aggregate(F.filter(characters, lambda char: char != ""), F.lit(0), lambda rest, char: F.when(
        char.rlike("[A-Z]"), (rest * 100 + F.ascii(char) - 55) % 97).otherwise((rest * 10 + F.ascii(char) - 48) % 97))


def new_account(account: Column, seed: Column) -> Column:
    """An IBAN of the same country and layout with valid check digits."""
    country = F.substring(account, 1, 2)
    check = lambda body: F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    return once(same_layout(F.substring(account, F.lit(5), F.length(account)), seed), lambda body: F.concat(country, check(body), body))


def moved_date(entity: Column, key: str) -> Column:
    """The date at the end of ``entity`` moved back by a number of days that the key
    decides, so that different dates stay different; an impossible date stays."""
    days = 400 + int(hashlib.sha256(f"{key}|days".encode()).hexdigest(), 16) % 3000
    date = F.substring(entity, F.length(entity) - 9, F.lit(10))
    moved = [F.date_format(F.date_sub(F.try_to_timestamp(date, F.lit(layout)).cast("date"), days), layout) for layout in DATE_LAYOUTS]
    return F.concat(F.substring(entity, F.lit(1), F.length(entity) - 10), F.coalesce(*moved, date))


def new_initial(name: Column, key: str) -> Column:
    """The first letter of the surrogate of a lower-case name. In each block of letters
    the key puts them on a ring, where each is replaced by the next. So different initials
    stay different, and an initial fits the whole name's surrogate."""
    old = new = ""
    for first, end in LETTER_BLOCKS:
        letters = [c for c in map(chr, range(first, end)) if c.islower() and len(c.upper()) == 1 and c.upper().lower() == c and c.upper() != c]
        ring = "".join(sorted(letters, key=lambda c: hashlib.sha256(f"{key}|initial|{c}".encode()).digest()))
        old, new = old + ring, new + ring[1:] + ring[:1]
    return F.translate(F.regexp_extract(name, r"\p{L}", 0), old, new)


def new_name(kind: Column, name: Column, seed: Column, tries: Column, key: str) -> Column:
    """An invented name in the script of ``name``, longer with each further try."""
    def built(script: str) -> Column:
        parts = F.split(F.lit(SYLLABLES[script]), ",")
        endings = ENDINGS[script]
        end = F.when(kind == "f", endings["f"]).when(kind == "m", endings["m"]).otherwise(endings["surname"])
        initial, vowel = new_initial(name, key), SYLLABLES[script][1]
        link = F.when(initial.rlike("[aeiouаеиоуыэюяαεηιουω]"), "").otherwise(vowel)
        return F.concat(initial, link, joined(tries + 2, lambda i: F.get(parts, drawn(seed, i, 20))), end)
    return (F.when(name.rlike(r"\p{IsCyrillic}"), built("cyrillic"))
            .when(name.rlike(r"\p{IsGreek}"), built("greek")).otherwise(built("latin")))


def surrogate(kind: Column, value: Column, key: str, tries: Column) -> Column:
    """The surrogate of a canonical value (see :func:`units`)."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, tries.cast("string")), 256)
    domain = F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), F.substring_index(value, "@", -1)), 256)
    host = F.concat(joined(F.lit(8), lambda i: F.char(drawn(domain, i, 26) + 97)), F.lit(".example.com"))
    return (F.when(kind == "email", F.concat(same_layout(F.substring_index(value, "@", 1), seed), F.lit("@"), host))
            .when(kind == "ip", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (drawn(seed, i, 254) + 1).cast("string")), "."))
            .when(kind == "card", new_card(value, seed)).when(kind.isin("phone", "ssn"), new_digits(value, seed))
            .when(kind == "iban", new_account(value, seed))
            .when(kind == "credential", same_layout(value, seed)).otherwise(new_name(kind, value, seed, tries, key)))


def credential_value(entity: Column) -> Column:
    return F.regexp_extract(entity, r"^(?:AKIA|.*?[=:]\s*[\"']?)(.*)$", 1)


def name_parts(entity: Column) -> Column:
    """The names after the titles, each with its particles."""
    return F.split(F.regexp_replace(entity, f"^{TITLES}", ""), rf"(?<!(?:^| )(?:{PARTICLES})) ")


def gender(entity: Column) -> Column:
    """By the first title; if that has no gender, by the ending of the first name."""
    by_name = entity.rlike(rf"^(?:(?:{ACADEMIC})\.? )*(?:{FEMALE_NAMES}|\p{{L}}+[aаяαη]) ")
    return F.when(entity.rlike(rf"^(?:{FEMALE})\.? ") | by_name, "f").otherwise("m")


def first_names(found: Column) -> Column:
    """(kind, value) of the first names among the entities of a text."""
    people = F.filter(found, lambda entity: kind_of(entity) == "name")
    return F.array_distinct(F.flatten(F.transform(people, lambda entity: once(name_parts(entity), lambda parts: F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(gender(entity).alias("kind"), F.lower(part).alias("value")))))))


def units(entity: Column, firsts: Column) -> Column:
    """The (kind, value) pairs that an entity's surrogate is built from, in canonical
    form: a phone number without country code or layout, names apart and lower-case. A
    name alone is a surname unless it is one of the text's first names ``firsts``. Card
    and account numbers with a wrong check digit are other numbers and have none, and
    dates need none."""
    known = lambda part: F.get(F.filter(firsts, lambda first: first["value"] == F.lower(part)), F.lit(0))["kind"]
    role = lambda i, parts, part: (F.when(i < F.size(parts) - 1, gender(entity))
                                   .when(F.size(parts) == 1, F.coalesce(known(part), F.lit("surname"))).otherwise("surname"))
    names = once(name_parts(entity), lambda parts: F.transform(
        parts, lambda part, i: F.struct(role(i, parts, part).alias("kind"), F.lower(part).alias("value"))))
    plain = F.regexp_replace(entity, r"[^A-Za-z0-9]", "")

    def canonical(kind: Column) -> Column:
        value = (F.when(kind == "email", F.lower(entity)).when(kind == "ip", entity).when(kind == "street", F.lower(entity))
                 .when((kind == "card") & (card_total(plain) % 10 == 0), plain)
                 .when((kind == "iban") & (account_remainder(plain) == 1), plain).when(kind == "ssn", plain)
                 .when(kind == "phone", F.regexp_replace(entity, r"^\+\d{1,3}(?=\D)|\D", ""))
                 .when(kind == "credential", credential_value(entity)))
        one = F.filter(F.array(F.struct(kind.alias("kind"), value.alias("value"))), lambda unit: unit["value"].isNotNull())
        return F.when(kind == "name", names).otherwise(one)

    return once(kind_of(entity), canonical)


def written_names(entity: Column, news: Column) -> Column:
    """The surrogates of the names after a title, in the case of :func:`name_parts`."""
    parts = name_parts(entity)
    # Russian and Greek surnames have forms for women and men.
    female = gender(entity) == "f"
    form = lambda name: (F.when(name.endswith("нов") & female, F.concat(name, F.lit("а")))
                         .when(name.endswith("ίδη") & ~female, F.concat(name, F.lit("ς"))).otherwise(name))
    return F.transform(news, lambda name, i: F.when(F.get(parts, i).endswith("."), F.concat(F.upper(F.substring(name, 1, 1)), F.lit(".")))
                       .when(F.get(parts, i).rlike(r"^[\p{Lu}'’-]{2,}$"), F.upper(form(name))).otherwise(F.initcap(form(name))))


def without_names(pieces: Column, names: Column, known: Column) -> Column:
    """``pieces`` of a text with every mention of ``names`` (name, new) replaced, also
    in capitals. Before another capitalised word that is not in ``known`` (old and new
    names, joined by "|"), it is part of another term, as in "Brown County"."""
    def replace(texts: Column, name: Column, new: Column) -> Column:
        mention = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), name, F.lit(r"(?![\p{L}\p{N}])(?! (?!(?iu:"), known, F.lit(r")(?!\p{L}))\p{Lu}\p{L})"))
        return F.transform(texts, lambda text: F.regexp_replace(text, mention, new))

    def both_cases(texts: Column, pair: Column) -> Column:
        return replace(replace(texts, pair["name"], pair["new"]), F.upper(pair["name"]), F.upper(pair["new"]))

    return F.aggregate(names, pieces, both_cases)


def written_street(entity: Column, name: Column) -> Column:
    """A street address with another name and number and the same kind of street."""
    number = same_layout(F.regexp_extract(entity, r"\d+", 0), name)
    english = F.concat(number, F.lit(" "), F.initcap(name), F.lit(" "), F.substring_index(entity, " ", -1))
    german = F.concat(F.initcap(name), F.regexp_extract(entity, "(?:straße|strasse|gasse|allee) ", 0), number)
    return F.when(entity.rlike("^[0-9]"), english).otherwise(german)


def written(entity: Column, news: Column, key: str) -> Column:
    """The surrogates of an entity's units in the entity's own layout."""
    first = F.get(news, F.lit(0))
    lead = F.regexp_extract(entity, r"^(\+\d{1,3}(?=\D))?", 0)

    def placed(text: Column) -> Column:
        def character(i: Column) -> Column:
            char = F.substring(text, i, F.lit(1))
            nth = F.length(F.regexp_replace(F.substring(text, F.lit(1), i), "[^A-Za-z0-9]", ""))
            return F.when(char.rlike("[A-Za-z0-9]"), F.substring(first, nth, F.lit(1))).otherwise(char)
        return joined(F.length(text), character)

    return once(kind_of(entity), lambda kind: (
        F.when(kind == "birth", moved_date(entity, key)).when(F.size(news) == 0, entity)
        .when(kind.isin("email", "ip"), first).when(kind == "street", written_street(entity, first))
        .when(kind.isin("card", "ssn", "iban"), placed(entity))
        .when(kind == "phone", F.concat(lead, placed(F.substring(entity, F.length(lead) + 1, F.length(entity)))))
        .when(kind == "credential", F.concat(F.substring(entity, F.lit(1), F.length(entity) - F.length(first)), first))
        .otherwise(F.concat(F.regexp_extract(entity, f"^(?:{TITLES})?", 0), F.array_join(written_names(entity, news), " ")))))


def settled_units(found: DataFrame, key: str, work: WorkFolder) -> DataFrame:
    """Distinct (kind, value) with the number of tries after which no two values of a
    kind share a surrogate and no surrogate is a value met in the data."""
    current = work.stage(found.distinct().withColumn("tries", F.lit(0)))
    while True:
        new = current.withColumn("new", surrogate(F.col("kind"), F.col("value"), key, F.col("tries")))
        claims = new.select("kind", "new", "value").union(current.select("kind", F.col("value").alias("new"), F.lit("")))
        taken = work.stage(claims.groupBy("kind", "new").agg(F.min("value").alias("keeper"), F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("kind", "new", "keeper"))
        if taken.isEmpty():
            return current
        lost = F.col("keeper").isNotNull() & (F.col("keeper") != F.col("value"))
        following = work.stage(new.join(taken, ["kind", "new"], "left")
                               .select("kind", "value", (F.col("tries") + lost.cast("int")).alias("tries")))
        work.drop(current)
        current = following


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced; all rows and all
    other columns stay as they are.

    A null text stays null, a text without entities unchanged, and an empty table empty;
    long texts are searched whole. Few values need a second try for a surrogate of their
    own; only these are joined to the texts that hold them."""
    work = WorkFolder(docs.sparkSession, "surrogates")
    parts = [f"_{part}_{len(docs.columns)}" for part in ("found", "firsts", "news", "names", "known", "tries", "text")]
    found_col, firsts_col, news_col, names_col, known_col, tries_col, hash_col = (
        next(n + "_" * i for i in range(99) if n + "_" * i not in docs.columns) for n in parts)
    text, found = F.col(text_col), F.regexp_extract_all(F.col(text_col), F.lit(ENTITY), 0)
    entities = docs.select(F.xxhash64(text).alias("text"), F.explode(F.array(found)).alias("found")).where(F.size("found") > 0)
    entities = once_a_row(entities, "firsts", first_names(F.col("found")))
    entities = entities.select("text", "firsts", F.explode(F.array_distinct("found")).alias("entity"))
    held = work.stage(entities.select("text", F.explode(units(F.col("entity"), F.col("firsts"))).alias("unit"))
                      .select("text", "unit.kind", "unit.value").distinct())
    again = work.stage(settled_units(held.select("kind", "value").distinct(), key, work).where("tries > 0"))
    tries = lambda unit: F.lit(0)
    rows = once_a_row(once_a_row(docs, found_col, found), firsts_col, first_names(F.col(found_col)))
    if not again.isEmpty():
        label = F.concat_ws(":", "kind", "value")
        maps = work.stage(held.join(again, ["kind", "value"]).groupBy("text")
                          .agg(F.map_from_entries(F.collect_set(F.struct(label, "tries"))).alias(tries_col))
                          .withColumnRenamed("text", hash_col))
        rows = rows.join(maps, F.xxhash64(text) == F.col(hash_col), "left")
        tries = lambda unit: F.coalesce(F.col(tries_col)[F.concat_ws(":", unit["kind"], unit["value"])], F.lit(0))
    rows = once_a_row(rows, news_col, F.transform(F.col(found_col), lambda entity: F.transform(
        units(entity, F.col(firsts_col)), lambda unit: surrogate(unit["kind"], unit["value"], key, tries(unit)))))
    pairs = F.flatten(F.zip_with(found_col, news_col, lambda entity, news: F.when(kind_of(entity) == "name", F.zip_with(
        name_parts(entity), written_names(entity, news), lambda a, b: F.struct(a.alias("name"), b.alias("new")))).otherwise(F.array())))
    # An initial alone is no mention; longer names go first, as they may hold shorter ones.
    rows = once_a_row(rows, names_col, F.array_sort(F.filter(F.array_distinct(pairs), lambda pair: ~pair["name"].endswith(".")),
                                                    lambda a, b: F.length(b["name"]) - F.length(a["name"])))
    rows = once_a_row(rows, known_col, F.array_join(F.concat(F.col(names_col)["name"], F.col(names_col)["new"]), "|"))
    new = F.zip_with(found_col, news_col, lambda entity, news: written(entity, news, key))
    between = without_names(F.split(text, ENTITY, -1), F.col(names_col), F.col(known_col))
    replaced = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    whole = F.when(F.size(F.col(found_col)) > 0, replaced).otherwise(text)
    return rows.select(*[whole.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
