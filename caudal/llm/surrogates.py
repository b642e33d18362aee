"""Replacing personal data by surrogates that keep its kind, format and identity.

E-mail addresses, phone numbers, card numbers, IP addresses and names after a
title are found in each text. Every distinct entity gets one surrogate, derived
from a secret key: the same person, number or host gets the same surrogate in
all documents and spellings, and different ones never share one. People are told
apart by surname, gender and given names. That is
checked over the whole corpus; an entity whose surrogate is taken, or is itself
some real entity, moves on to its next candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.matches import pieces
from caudal.operators.joins import small_side_join
from caudal.sources.tables import read_table

KEY_CONF = "spark.caudal.surrogateKey"
DEFAULT_KEY = "set spark.caudal.surrogateKey to your own secret"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9A-Za-z])"
PHONE = (r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
         r"|(?<![0-9A-Za-z])\+[0-9](?:[ .-]?[0-9]){6,18}(?![0-9A-Za-z])"
         r"|(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])")
# A title tells where a name begins and its gender.
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE = ("Mrs", "Ms", "Frau", "Madame", "Señora", "Госпожа")
DEGREES = ("Dr", "Prof", "Professor", "Doktor", "Doctor")
TITLE = rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? (?:(?:{'|'.join(DEGREES)})\.? )*+"
# A name is a run of capitalised words: with hyphens, apostrophes (but not "'s") and inner capitals, as in
# O'Brien, Anna-Maria, McDonald or d'Arc, and with initials and particles before them. The last word is the surname.
WORD = (rf"(?!(?:{'|'.join(MALE + FEMALE + DEGREES)}|Jr|Sr|II|III|IV)(?!\p{{L}}))(?:\p{{Ll}}{{1,4}}['’-]?)?\p{{Lu}}"
        r"(?:[\p{L}\p{M}]|['’-](?!(?:s|d|ll|re|ve)(?!\p{L}))\p{L})++")
BEFORE = (r"(?:\p{Lu}\.[ -]?|\p{Lu} |(?:(?:von|van|de)(?: (?:der|den|dem|la|las|los))?|vom|zu|zum|zur|ten|ter|del|della|di|da|do|dos|das|du|la|le"
          r"|los|las|el|al|bin|bint|ibn|af|av|y) )*+")
NAME = TITLE + BEFORE + WORD + f"(?: {BEFORE}{WORD})*+"
PARTICLE = r"^\p{Ll}+$"
ENTITY = "|".join(f"(?:{p})" for p in (EMAIL, IP, CARD, PHONE, NAME))
HINT = "@|[0-9]{3}|[+][0-9]|[0-9][.][0-9]|" + "|".join(MALE + FEMALE)  # in every text with an entity, and quick to look for

FIRST_NAMES = {
    ("latin", "m"): ("Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Simon"),
    ("latin", "f"): ("Anna", "Clara", "Diana", "Emma", "Helena", "Irene", "Julia", "Laura", "Maria", "Nora", "Sofia", "Vera"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Олег"),
    ("cyrillic", "f"): ("Алина", "Вера", "Дарья", "Елена", "Жанна", "Ирина", "Лидия", "Мария", "Нина", "Ольга"),
}
LATIN = ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "ri", "so", "tu", "va", "we", "ze", "lo")
CYRILLIC = ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ри", "со", "ту", "ва", "же", "зе", "ло")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def entity(found: Column) -> Column:
    """``kind:identity`` of a match, the same for all its spellings.

    Phone numbers are told apart by their last ten digits. People are
    ``person:gender:names``, see :func:`name_parts`.
    """
    kind = lambda name, value: F.concat(F.lit(name + ":"), value)
    gender = F.when(F.regexp_extract(found, r"^\p{L}+", 0).isin(*MALE), "m:").otherwise("f:")
    # Initials count as names; particles such as "van" stay as they are.
    words = F.split(F.regexp_replace(F.regexp_replace(found, "^" + TITLE, ""), r"(\p{Lu})\.[ -]?", "$1 "), " ")
    names = F.array_join(F.transform(words, lambda w: F.when(w.rlike(PARTICLE), w).otherwise(F.initcap(F.translate(w, "’", "'")))), " ")
    return (F.when(found.contains("@"), kind("email", F.lower(found)))
            .when(found.rlike(r"\p{L}"), kind("person", F.concat(gender, names)))
            .when(found.rlike(f"^{IP}$"), kind("ip", found))
            .when(F.length(digits(found)) == 16, kind("card", digits(found)))
            .otherwise(kind("phone", F.right(digits(found), F.lit(10)))))


def hashed(key: str, *parts: Column) -> Column:
    """Keyed hash as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts, F.lit(key)), 256)


def as_digits(hexadecimal: Column) -> Column:
    return F.translate(hexadecimal, "abcdef", "012345")


def with_check_digit(number: Column) -> Column:
    """Fifteen digits and the Luhn check digit of a card number."""
    def value(i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, 2 * digit).otherwise(digit)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), lambda s, i: s + value(i))
    return F.concat(number, ((10 - total % 10) % 10).cast("string"))


def syllables(hexadecimal: Column, n: Column, of: tuple[str, ...]) -> Column:
    table = F.array(*map(F.lit, of))
    pick = lambda i: F.get(table, F.conv(F.substring(hexadecimal, i, F.lit(1)), 16, 10).cast("int"))
    return F.array_join(F.transform(F.sequence(F.lit(1), n), pick), "")


def candidate(who: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of an entity, as an identity of the same kind."""
    kind, value = F.substring_index(who, ":", 1), F.regexp_replace(who, "^[a-z]+:", "")
    noise = hashed(key, who, attempt.cast("string"))
    octet = lambda i: (F.conv(F.substring(noise, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    # Later attempts are longer, so names cannot run out.
    size = F.least(attempt + 4, F.lit(60))
    male, cyrillic = value.startswith("m:"), F.substring_index(value, ":", -1).rlike(r"\p{IsCyrillic}")

    def given(script: str, of: tuple[str, ...], ending: str, female_ending: str) -> Column:
        pick = lambda names: F.get(F.array(*map(F.lit, names)), F.conv(F.substring(noise, 1, 6), 16, 10).cast("int") % len(names))
        listed = F.when(male, pick(FIRST_NAMES[script, "m"])).otherwise(pick(FIRST_NAMES[script, "f"]))
        made = F.concat(syllables(noise, size - 2, of), F.when(male, ending).otherwise(female_ending))
        return F.when(attempt == 0, listed).otherwise(F.initcap(made))

    return F.concat(kind, F.lit(":"), F.when(
        kind == "email", F.concat(syllables(noise, size, LATIN), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(kind == "domain", F.concat(syllables(noise, size + 1, LATIN), F.lit(".example")))
        .when(kind == "name", F.initcap(F.when(value.rlike(r"\p{IsCyrillic}"), syllables(noise, size, CYRILLIC))
                                        .otherwise(syllables(noise, size, LATIN))))
        .when(kind == "given", F.concat(F.substring_index(value, ":", 2), F.lit(":"), F.when(cyrillic, given("cyrillic", CYRILLIC, "н", "на"))
                                        .otherwise(given("latin", LATIN, "n", "na"))))
        .when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
        .when(kind == "card", with_check_digit(F.concat(F.substring(value, 1, 1), F.substring(as_digits(noise), 1, 14))))
        .otherwise(F.substring(as_digits(noise), F.lit(1), F.length(value))))


def assign(entities: DataFrame, key: str) -> DataFrame:
    """Give every distinct entity (``who``) a ``surrogate`` that no other has and that is no entity itself.

    Where several share a candidate, the first in order keeps it and the others
    try again; so the result depends on the set of entities and the key alone.
    """
    spark = entities.sparkSession
    current = entities.select("who", F.lit(0).alias("attempt"))
    while True:
        current = materialize(current.withColumn("surrogate", candidate(F.col("who"), F.col("attempt"), key)),
                              run_dir(spark, "surrogates"))
        owners = current.groupBy("surrogate").agg(F.min(F.struct(F.lit(0) - F.col("attempt"), "who"))["who"].alias("owner"))
        real = current.select(F.col("who").alias("surrogate"), F.lit(True).alias("real"))
        checked = current.join(owners, "surrogate").join(real, "surrogate", "left")
        clash = (F.col("owner") != F.col("who")) | F.col("real").isNotNull()
        if checked.where(clash).isEmpty():
            return current.select("who", "surrogate")
        current = checked.select("who", (F.col("attempt") + clash.cast("int")).alias("attempt"))


def name_parts(people: DataFrame) -> DataFrame:
    """One row per word of each person's (``who``) names: its place ``at``, the ``word`` and the entity ``part`` it is.

    A surname is ``name:surname``, so relatives keep a common one. A given name
    is ``given:gender:surname:name``: within a surname and gender no two share a
    surrogate, so no two people do. Particles are no entity.
    """
    names = F.split(F.substring_index("who", ":", -1), " ")
    surname = F.element_at("names", -1)
    return (people.select("who", F.substring("who", 8, 1).alias("gender"), names.alias("names"))
            .select("who", "gender", surname.alias("surname"), F.size("names").alias("n"), F.posexplode("names").alias("at", "word"))
            .select("who", "at", "word", F.when(F.col("at") == F.col("n") - 1, F.concat(F.lit("name:"), "surname"))
                    .when(~F.col("word").rlike(PARTICLE), F.concat_ws(":", F.lit("given"), "gender", "surname", "word")).alias("part")))


def assign_all(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for every distinct entity (``who``); those of people are put together from their names'."""
    person = F.col("who").startswith("person:")
    parts = materialize(name_parts(entities.where(person)), run_dir(entities.sparkSession, "name-parts"))
    named = parts.where("part is not null").select(F.col("part").alias("who")).distinct()
    email, domain = F.col("who").startswith("email:"), F.concat(F.lit("domain:"), F.substring_index("who", "@", -1))
    domains = entities.where(email).select(domain.alias("who")).distinct()
    given = assign(entities.where(~person).unionByName(named).unionByName(domains), key)
    # An address is a new name at the surrogate of its domain, which all addresses there share.
    hosts = given.where(F.col("who").startswith("domain:")).select(F.col("who").alias("domain"), F.substring_index("surrogate", ":", -1).alias("host"))
    addresses = small_side_join(given.where(email).withColumn("domain", domain), hosts, ["domain"], ["who"]).select(
        "who", F.concat(F.substring_index("surrogate", "@", 1), F.lit("@"), "host").alias("surrogate"))
    new = F.coalesce(F.substring_index("surrogate", ":", -1), "word")
    people = (parts.join(given.withColumnRenamed("who", "part"), "part", "left")
              .groupBy("who").agg(F.sort_array(F.collect_list(F.struct("at", new.alias("new")))).alias("words"))
              .select("who", F.concat(F.lit("person:"), F.array_join("words.new", " ")).alias("surrogate")))
    return given.where(~email).unionByName(addresses).unionByName(people)


def render(found: Column, surrogate: Column) -> Column:
    """Write a surrogate in the format of the match it replaces."""
    new = F.substring_index(surrogate, ":", -1)
    length = F.length(found)

    def digit(c: Column, i: Column) -> Column:
        right = F.length(digits(F.substring(found, i + 2, length)))  # digits that follow
        return F.when(c.rlike("[0-9]") & (right < F.length(new)), F.substring(new, F.length(new) - right, F.lit(1))).otherwise(c)

    number = F.array_join(F.transform(F.split(found, ""), digit), "")
    name = F.concat(F.regexp_extract(found, "^" + TITLE, 0), new)
    return (F.when(surrogate.startswith("email:") | surrogate.startswith("ip:"), new)
            .when(surrogate.startswith("person:"), name).otherwise(number))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns and texts stay as they are.

    Null and empty texts, and texts without an entity, come back unchanged.
    Repeated rows stay repeated. The order of rows is not kept.
    """
    spark = docs.sparkSession
    has = F.coalesce(F.col("row")[text].rlike(HINT) & F.col("row")[text].rlike(ENTITY), F.lit(False))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    gaps, found = pieces(F.col("row")[text], ENTITY)
    marked = (rows.where(has).withColumn("found", found)
              .withColumn("who", F.transform("found", entity)).withColumn("gaps", gaps))
    # Documents with the same entities in the same order share one list of surrogates.
    lists = materialize(marked.select("who").distinct(), run_dir(spark, "entity-lists"))
    given = assign_all(lists.select(F.explode("who").alias("who")).distinct(), key)
    single = lists.select(F.col("who").alias("all"), F.posexplode("who").alias("at", "who"))
    ready = (single.join(given, "who").groupBy("all").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
             .select(F.col("all").alias("who"), F.col("new.surrogate").alias("new")))
    ready = materialize(ready, run_dir(spark, "surrogate-lists"))
    written = F.zip_with("found", "new", lambda old, new: render(old, new))
    whole = F.array_join(F.flatten(F.transform(
        F.arrays_zip(F.col("gaps").alias("gap"), written.alias("hit")),
        lambda part: F.array(part["gap"], F.coalesce(part["hit"], F.lit(""))))), "")
    changed = marked.join(ready, "who").withColumn("written", whole).select(
        *(F.col("written").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
    return rows.where(~has).select("row.*").unionByName(changed)


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key comes from ``spark.caudal.surrogateKey``; whoever knows it can link
    surrogates to guesses of the originals, so set one and keep it.
    """
    return replace_entities(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_CONF, DEFAULT_KEY)
