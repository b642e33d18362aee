"""Finding credentials in texts: fixed patterns, and character Markov models for the rest.

Three patterns catch assigned passwords and tokens, access keys and long
hexadecimal strings. Other random strings are found by comparing two models of
which character follows which: one trained on random strings, one on ordinary
words and identifiers. A token is reported when the first explains it better by
a clear margin per character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.matches import spans
from caudal.llm.words import words
from caudal.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# Tokens for the models: 16 or more characters of the usual encodings, with a digit and a letter.
TOKEN = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
ASSIGNED_VALUE = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""  # in every match whose value is long enough
KINDS = ("assign", "access", "hex", "markov")

SAMPLE_DOCS = 500  # documents whose words train the model of ordinary strings, at most
SAMPLE_STRINGS = 5_000  # random strings that train the other model
MARGIN = 0.5  # log-likelihood ratio per character from which a token counts as random
ALPHABET = 128  # ASCII


def labelled_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, strings: int = SAMPLE_STRINGS) -> DataFrame:
    """(value, random) samples: words and identifiers made of them against hashes in three encodings.

    Words come from at most ``sample_docs`` documents, chosen by a hash; half
    are also written in capitals and joined to identifiers such as ``word_word2``.
    """
    spark = docs.sparkSession
    texts = docs.select("text").orderBy(F.xxhash64("text"), "text").limit(sample_docs)
    plain = texts.select(F.explode(words(F.regexp_replace(F.col("text"), r"\S*[0-9]\S*", " "))).alias("value")).distinct()
    word = F.regexp_replace("value", "[^A-Za-z]", "")
    ordinary = plain.select(F.explode(F.array(
        word, F.upper(word), F.concat(word, F.lit("_"), F.lower(word), F.lit("2")))).alias("value"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    noise = spark.range(strings).select(F.explode(F.array(
        digest, F.base64(F.unhex(digest)), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))).alias("value"),
        F.lit(True).alias("random"))
    return ordinary.where(F.length("value") > 1).unionByName(noise)


def fit_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of neighbouring ASCII characters.

    ``samples`` holds (value, random). One number for each of 128 x 128 pairs,
    whatever the size of the sample; pairs not seen count as seen half a time.
    Null values and other characters are left out; without samples every ratio is 0.
    """
    import math

    places = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = (samples.where(F.length("value") > 1).select("value", "random", places.alias("at"))
             .select("random", F.ascii(F.expr("substring(value, at, 1)")).alias("a"),
                     F.ascii(F.expr("substring(value, at + 1, 1)")).alias("b"))
             .where((F.col("a") < ALPHABET) & (F.col("b") < ALPHABET)).groupBy("random", "a", "b").count())
    seen = {True: {}, False: {}}
    for row in pairs.collect():  # at most 2 x 128 x 128 rows
        seen[row["random"]][row["a"], row["b"]] = row["count"]
    used = 64  # characters an encoding uses, for smoothing
    after = {kind: [0.5 * used] * ALPHABET for kind in seen}
    for kind, counts in seen.items():
        for (a, _), n in counts.items():
            after[kind][a] += n
    chance = lambda kind, a, b: (seen[kind].get((a, b), 0) + 0.5) / after[kind][a]
    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(ALPHABET) for b in range(ALPHABET)]


def randomness(value: Column, ratio: list[float]) -> Column:
    """Mean log-likelihood ratio of the neighbouring characters of an ASCII ``value``."""
    table = F.array(*map(F.lit, ratio)) if len(ratio) < 2 else F.from_json(
        F.lit("[" + ",".join(f"{x:.5f}" for x in ratio) + "]"), "array<double>")
    codes = F.transform(F.split(value, ""), F.ascii)
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.length(value) - 1, F.lit(1))),
                       lambda a, b: F.coalesce(F.get(table, a * ALPHABET + b), F.lit(0.0)))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.length(value) - 1, F.lit(1))


def find_secrets(docs: DataFrame, ratio: list[float], margin: float = MARGIN, text: str = "text") -> DataFrame:
    """Add ``secrets``: all spans as (start, kind, end), ordered by start, then kind.

    ``kind`` is the place in :data:`KINDS`. Offsets count code points and ``end``
    is exclusive. A token that overlaps a pattern's span is not reported again.
    Null and empty texts have an empty list. A column named ``secrets`` is replaced.
    """
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 8
    found = (docs.withColumn("_assign", F.filter(spans(F.col(text), ASSIGNED, ASSIGNED_VALUE), long_enough))
             .withColumn("_access", spans(F.col(text), ACCESS_KEY)).withColumn("_hex", spans(F.col(text), HEX))
             .withColumn("_base", F.concat("_assign", "_access", "_hex")))
    apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = found.withColumn("_markov", F.filter(
        spans(F.col(text), TOKEN, "[0-9]"), lambda s: apart(s) & (randomness(s["value"], ratio) > margin)))
    kind = lambda column, nth: F.transform(column, lambda s: F.struct(
        s["start"].alias("start"), F.lit(nth).alias("kind"), s["end"].alias("end")))
    return (found.withColumn("secrets", F.array_sort(F.concat(
        kind("_assign", 0), kind("_access", 1), kind("_hex", 2), kind("_markov", 3))))
        .drop("_assign", "_access", "_hex", "_markov", "_base"))


def written(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a checksum of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_ratio(labelled_strings(docs))).select("doc_id", "secrets")
    count = lambda nth: F.size(F.filter("secrets", lambda s: s["kind"] == nth)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"), count(3).alias("n_markov"))
