"""Replace personal data and secrets with surrogates, in built-in functions only.

Each entity gets a stand-in of its own type and format, derived from a secret
key: digits stay digits, separators and letter case stay where they are, names
keep gender and script, cards keep a valid check digit, mail addresses and
network addresses come from reserved ranges.  The same entity gets the same
stand-in in every document, whatever its spelling.  Two entities never share
one, and no stand-in is an entity of the corpus: the distinct entities are
checked against each other, and those that collide are derived anew.  Stand-ins
get longer with the number of attempts, so their supply has no end.

A secret without a letter or digit is masked already and no entity.

Null texts stay null.  Texts without entities stay as they are.  Other columns
are kept; repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.common import cut_lineage

HONORIFICS = {
    "male": ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Sir", "Господин"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"),
    "any": ("Dr", "Prof"),
}
GIVEN_NAMES = {
    "male": ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Henry", "Ivan", "Jonas", "Karl", "Leon", "Martin",
             "Noah", "Oscar", "Paul", "Simon"),
    "female": ("Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Helen", "Irene", "Julia", "Karin", "Laura",
               "Maria", "Nora", "Olga", "Paula", "Sophia"),
    "any": ("Alex", "Andrea", "Casey", "Charlie", "Dominique", "Eden", "Jordan", "Kim", "Luca", "Morgan", "Noa",
            "Robin", "Sam", "Sascha", "Sidney", "Toni"),
}
CYRILLIC_NAMES = {
    "male": ("Адам", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег",
             "Павел", "Роман", "Семён", "Фёдор"),
    "female": ("Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Кира", "Лидия", "Мария", "Нина",
               "Ольга", "Полина", "Софья", "Юлия"),
}
CYRILLIC_NAMES["any"] = CYRILLIC_NAMES["male"]
LATIN_SYLLABLES = ("ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "wu", "za")
CYRILLIC_SYLLABLES = ("ба", "де", "фи", "го", "ху", "ка", "ле", "ми", "но", "пу", "ра", "се", "ти", "во", "ду", "за")
# Attempts at a stand-in as long as the entity, before longer ones are tried.
OWN_LENGTH = 4

# Lookarounds keep matches whole and stop a long run of letters from being tried at every letter.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
KEY = r"(?<!\w)(?:AKIA[0-9A-Z]{16}|(?:ghp_|sk-)[A-Za-z0-9]{16,}+|(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,}+)(?!\w)"
PASSWORD = r"(?<=(?:password|passwd|secret)[=:])(?=[^\s\"',;\p{L}\p{N}]*+[\p{L}\p{N}])[^\s\"',;]{4,}+"
IBAN = r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w)"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\w]|\.[0-9])"
CARD = r"(?<![\w-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\w-])"
PHONE = (
    r"(?:(?<!\w)\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){1,3}"
    r"|(?<!\w)\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?<![\w-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![\w-])"
)
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
NAME_KINDS = ("male", "female", "any", "surname")
TITLES = "|".join(t for titles in HONORIFICS.values() for t in titles)
PERSON = rf"(?<![\p{{L}}])(?:{TITLES})\.? \p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)?"
KINDS = (("email", EMAIL), ("secret", f"{PASSWORD}|{KEY}"), ("iban", IBAN), ("address", ADDRESS), ("phone", PHONE),
         ("social", SOCIAL), ("card", CARD), ("person", PERSON))
ENTITY = "|".join(f"(?:{pattern})" for _, pattern in KINDS)
# Every entity holds a digit, an @ or a title, or follows one of these words.
HINT = rf"[0-9@]|password|passwd|secret|(?:{TITLES})\.? \p{{Lu}}"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _unit(kind: str, name: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), name.alias("name"))


def _units(entity: Column) -> Column:
    """The parts of an entity that get surrogates: its plain form, or each name of a person."""
    names = F.split(F.regexp_replace(entity, rf"^(?:{TITLES})\.? ", ""), " ")
    title = F.regexp_extract(entity, rf"^({TITLES})\.? ", 1)
    given = F.when(title.isin(*HONORIFICS["male"]), "male").when(title.isin(*HONORIFICS["female"]), "female").otherwise("any")
    last = F.struct(F.lit("surname").alias("kind"), F.lower(F.element_at(names, -1)).alias("name"))
    people = F.when(F.size(names) == 1, F.array(last)).otherwise(
        F.array(F.struct(given.alias("kind"), F.lower(names[0]).alias("name")), last))
    return (
        F.when(entity.contains("@"), F.array(_unit("email", F.lower(entity))))
        .when(entity.rlike(rf"^(?:{TITLES})\.? \p{{Lu}}"), people)
        .when(entity.rlike(f"^(?:{ADDRESS})$"), F.array(_unit("address", entity)))
        .when(entity.rlike(f"^(?:{SOCIAL})$"), F.array(_unit("social", _digits(entity))))
        .when(entity.rlike(f"^(?:{PHONE})$"), F.array(_unit("phone", F.right(_digits(entity), F.lit(10)))))
        .when(entity.rlike(f"^(?:{CARD})$"), F.array(_unit("card", _digits(entity))))
        .when(entity.rlike(f"^(?:{IBAN})$"), F.array(_unit("iban", F.replace(entity, F.lit(" "), F.lit("")))))
        .otherwise(F.array(_unit("secret", entity)))
    )


def _pick(digest: Column, at: int | Column, options: tuple[str, ...]) -> Column:
    """One of sixteen options, by one hexadecimal digit of the digest."""
    return F.element_at(F.array(*map(F.lit, options)), F.instr(F.lit("0123456789abcdef"), F.substring(digest, at, 1)))


def _refill(text: Column, digest: Column) -> Column:
    """``text`` with other digits and letters; hexadecimal texts stay hexadecimal."""
    digits = F.translate(digest, "abcdef", "914703")
    letters = F.when(text.rlike("^[0-9a-f]+$"), F.translate(digest, "0123456789", "abcdefabcd")).otherwise(
        F.translate(digest, "0123456789abcdef", "bghjkmnpqrstuvwx"))

    def refill(pool: Column) -> Column:
        def other(c: Column, i: Column) -> Column:
            at = i % 128 + 1
            return (F.when(c.rlike(r"\p{N}"), F.substr(pool["digits"], at, F.lit(1)))
                    .when(c.rlike(r"\p{Lu}"), F.upper(F.substr(pool["letters"], at, F.lit(1))))
                    .when(c.rlike(r"\p{L}"), F.substr(pool["letters"], at, F.lit(1))).otherwise(c))

        return F.array_join(F.transform(F.split(text, ""), other), "")

    return _let(F.struct(digits.alias("digits"), letters.alias("letters")), refill)


def _with_check_digit(digits: Column) -> Column:
    """Card digits whose last one makes the card checksum right."""
    body = F.reverse(F.split(F.substr(digits, F.lit(1), F.length(digits) - 1), ""))
    doubled = F.transform(body, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def _surrogate(key: str, unit: Column, attempt: Column) -> Column:
    """The plain form of a unit's stand-in; another one for each attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), unit["kind"], unit["name"], attempt.cast("string")), 512)
    known = F.struct(digest.alias("digest"), unit["kind"].alias("kind"), unit["name"].alias("name"), attempt.alias("attempt"))
    filled = _let(known, lambda k: F.struct(
        k["digest"], k["kind"], k["name"], k["attempt"], F.when(
            ~k["kind"].isin(*NAME_KINDS), _refill(k["name"], k["digest"])).alias("other")))
    return _let(filled, _stand_in)


def _stand_in(unit: Column) -> Column:
    digest, kind, name, attempt, other = (unit[c] for c in ("digest", "kind", "name", "attempt", "other"))
    cyrillic = name.rlike(r"\p{IsCyrillic}")

    def syllables(start: int, n: int) -> Column:
        return F.when(cyrillic, F.concat(*[_pick(digest, start + k, CYRILLIC_SYLLABLES) for k in range(n)])).otherwise(
            F.concat(*[_pick(digest, start + k, LATIN_SYLLABLES) for k in range(n)]))

    def more_syllables(n: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(
            cyrillic, _pick(digest, i % 100 + 20, CYRILLIC_SYLLABLES)).otherwise(_pick(digest, i % 100 + 20, LATIN_SYLLABLES))), "")

    def given(gender: str) -> Column:
        plain = F.when(cyrillic, _pick(digest, 1, CYRILLIC_NAMES[gender])).otherwise(_pick(digest, 1, GIVEN_NAMES[gender]))
        return F.when(attempt == 0, plain).otherwise(F.concat(plain, F.lit("-"), F.initcap(more_syllables(attempt + 5))))

    surname = F.when(attempt == 0, syllables(8, 5)).otherwise(F.concat(syllables(8, 5), more_syllables(attempt)))
    tail = F.when(attempt < OWN_LENGTH, "").otherwise(F.right(F.translate(digest, "abcdef", "914703"), attempt - OWN_LENGTH + 1))
    octets = [F.conv(F.substring(digest, k, 2), 16, 10) for k in (1, 3, 5)]
    # Once the private range is crowded, addresses come from the longer ones reserved for documentation.
    address = F.when(attempt < 2 * OWN_LENGTH, F.concat_ws(".", F.lit("10"), *octets)).otherwise(
        F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, k, 4) for k in range(1, 25, 4)]))
    return (
        F.when(kind == "email", F.concat(F.substring_index(other, "@", 1), tail, F.lit("@"), F.translate(
            F.substring(digest, 100, 8), "0123456789", "ghijklmnop"), F.lit(".example.com")))
        .when(kind == "address", address)
        .when(kind == "card", _with_check_digit(F.concat(
            F.substring(name, 1, 1), F.substr(other, F.lit(2), F.length(name)), tail)))
        .when(kind == "iban", F.concat(F.substring(name, 1, 2), F.substr(other, F.lit(3), F.length(name)), tail))
        .when((kind == "secret") & name.rlike("^(?:AKIA|ghp_)"), F.concat(
            F.substring(name, 1, 4), F.substr(other, F.lit(5), F.length(name)), tail))
        .when(kind == "surname", F.initcap(surname))
        .when(kind == "male", given("male")).when(kind == "female", given("female")).when(kind == "any", given("any"))
        .otherwise(F.concat(other, tail))
    )


def _in_format(entity: Column, units: Column, plain: Column) -> Column:
    """Plain stand-ins written the way the entity was written."""
    kind, own_length = units[0]["kind"], F.length(units[0]["name"])
    characters = F.split(entity, "")

    def fill(c: Column, i: Column) -> Column:
        right = F.length(_digits(F.substr(entity, i + 1, F.length(entity))))
        return F.when(c.rlike("[0-9]") & (right <= own_length), F.substr(
            plain[0], own_length - right + 1, F.lit(1))).otherwise(c)

    spaced = F.when(entity.contains(" "), F.trim(F.regexp_replace(plain[0], "(.{4})", "$1 "))).otherwise(plain[0])
    title = F.regexp_extract(entity, rf"^((?:{TITLES})\.? )", 1)
    return (
        F.when(kind.isin("phone", "social", "card"), F.concat(
            F.array_join(F.transform(characters, fill), ""), F.substr(plain[0], own_length + 1, F.length(plain[0]))))
        .when(kind == "iban", spaced)
        .when(kind.isin(*NAME_KINDS), F.concat(title, F.array_join(plain, " ")))
        .otherwise(plain[0])
    )


def find_entities(text: Column) -> Column:
    """All entities of a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def _genders(units: DataFrame) -> DataFrame:
    """``(kind, name, own)`` of distinct units: first names without a known gender take the one other mentions give them."""
    gendered = units.filter(F.col("kind").isin("male", "female")).groupBy("name").agg(
        F.min("kind").alias("gender"), F.max("kind").alias("other")).filter("gender = other").select(
        F.lit("any").alias("kind"), "name", "gender")
    return units.join(gendered, ["kind", "name"], "left").select("kind", "name", F.coalesce("gender", "kind").alias("own"))


def _settle(spark: SparkSession, key: str, units: DataFrame) -> DataFrame:
    """The distinct units whose stand-in isn't simply their first one.

    ``own`` is the kind of stand-in they get and ``attempt`` how many were taken before.
    """
    known = cut_lineage(spark, _genders(units.distinct()))
    # All names share one pool: no stand-in for a surname is another person's first name.
    pool = F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind")).alias("pool")
    table = known.select(F.col("own").alias("kind"), "name").distinct().select(pool, "kind", "name", F.lit(0).alias("attempt"))
    while True:
        claims = table.withColumn("claim", F.lower(_surrogate(key, F.struct("kind", "name"), F.col("attempt"))))
        first = claims.groupBy("pool", "claim").agg(F.min(F.struct("attempt", "name", "kind")).alias("first"))
        taken = table.select("pool", F.lower("name").alias("claim"), F.lit(True).alias("taken")).distinct()
        judged = claims.join(first, ["pool", "claim"]).join(taken, ["pool", "claim"], "left")
        again = (F.col("first.name") != F.col("name")) | (F.col("first.kind") != F.col("kind")) | F.col("taken").isNotNull()
        table = cut_lineage(spark, judged.select(
            "pool", "kind", "name", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")))
        if table.filter("again").isEmpty():
            settled = table.select(F.col("kind").alias("own"), "name", "attempt")
            return cut_lineage(spark, known.join(settled, ["own", "name"]).filter("attempt > 0 or own != kind"))
        table = table.drop("again")


def _without_title(person: Column) -> Column:
    return F.regexp_replace(person, rf"^(?:{TITLES})\.? ", "")


def _untitled(entities: Column, surrogates: Column, between: Column) -> Column:
    """Full names of a text's persons that also stand there without a title, with their stand-ins."""
    people = F.filter(F.arrays_zip(entities.alias("name"), surrogates.alias("stand_in")), lambda p: p["name"].rlike(
        rf"^(?:{TITLES})\.? \p{{Lu}}[\p{{L}}'-]+ "))
    names = F.array_distinct(F.transform(people, lambda p: F.struct(
        _without_title(p["name"]).alias("name"), _without_title(p["stand_in"]).alias("stand_in"))))
    rest = F.array_join(between, "\n")
    return F.when(F.size(people) > 0, F.filter(names, lambda p: rest.contains(p["name"])))


def _rename(gap: Column, people: Column) -> Column:
    """Text between entities with the stand-ins of people named there."""
    return F.aggregate(people, gap, lambda text, p: F.regexp_replace(
        text, F.concat(F.lit(r"(?<![\p{L}'-])"), p["name"], F.lit(r"(?![\p{L}-])")), p["stand_in"]))


def replace_entities(spark: SparkSession, docs: DataFrame, key: str = "corpus", text: str = "text") -> DataFrame:
    """``docs`` with every entity in column ``text`` replaced by its surrogate.

    Persons are found by their title; their full names are then replaced wherever the same text repeats them without one.
    """
    found = docs.select(F.col(text).alias("text")).withColumn("entity", F.explode(find_entities(F.col("text"))))
    units = found.select(F.xxhash64("text").alias("__text"), F.explode(_units(F.col("entity"))).alias("unit"))
    again = _settle(spark, key, units.select("unit.kind", "unit.name"))
    rows = docs.withColumn("__entities", find_entities(F.col(text)))
    if again.isEmpty():
        rows = rows.withColumn("__attempts", F.lit(None).cast("map<string,struct<own:string,attempt:int>>"))
    else:
        # Texts with a unit that needed another attempt learn of it by the hash of the text.
        named = F.concat_ws("|", "kind", "name")
        # Written first, so that Spark knows when they are few and leaves the texts where they are.
        known = cut_lineage(spark, units.select("__text", "unit.kind", "unit.name").distinct().join(
            again, ["kind", "name"]).groupBy("__text").agg(
            F.map_from_entries(F.collect_list(F.struct(named, F.struct("own", "attempt")))).alias("__attempts")))
        rows = rows.withColumn("__text", F.when(F.size("__entities") > 0, F.xxhash64(F.col(text)))).join(
            known, "__text", "left").drop("__text")

    def plain(unit: Column) -> Column:
        settled = F.try_element_at(F.col("__attempts"), F.concat_ws("|", unit["kind"], unit["name"]))
        return _surrogate(key, F.struct(F.coalesce(settled["own"], unit["kind"]).alias("kind"), unit["name"].alias("name")),
                          F.coalesce(settled["attempt"], F.lit(0)))

    rows = rows.withColumn("__units", F.transform("__entities", _units))
    rows = rows.withColumn("__plain", F.transform("__units", lambda units: F.transform(units, plain)))
    rows = rows.withColumn("__surrogates", F.transform(
        "__entities", lambda e, i: _in_format(e, F.get(F.col("__units"), i), F.get(F.col("__plain"), i))))
    rows = rows.withColumn("__between", F.when(F.size("__entities") > 0, F.split(F.col(text), ENTITY, -1)))
    rows = rows.withColumn("__people", _untitled(F.col("__entities"), F.col("__surrogates"), F.col("__between")))
    between = F.when(F.size("__people") > 0, F.transform("__between", lambda gap: _rename(gap, F.col("__people")))).otherwise(
        F.col("__between"))
    joined = F.array_join(F.transform(between, lambda gap, i: F.concat(
        gap, F.coalesce(F.get(F.col("__surrogates"), i), F.lit("")))), "")
    rows = rows.withColumn(text, F.when(F.size("__entities") > 0, joined).otherwise(F.col(text)))
    return rows.select(*docs.columns)
