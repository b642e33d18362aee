"""Filtering web pages by URL: site rules first, then learned path templates.

Each host's paths form a tree. A segment that few pages share, on its host and
over all hosts, becomes a wildcard, such as an article number; the rest stay as written. That
leaves a few templates per host, for instance ``/news/*``. Pages on which a site
rule has decided are the labels: a template is blocked when most of its
labelled pages are, smoothed towards similar branches and, where a host has no
labels, towards the same template on all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.config import materialize, run_dir
from caudal.llm.words import lower_ascii
from caudal.operators.joins import small_side_join
from caudal.sources.tables import read_table

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
LEVELS = 4  # path segments told apart; deeper ones share the wildcard "**"
KEEP_PAGES = 5  # that a segment needs to stay as written
KEEP_FACTOR = 10  # times the square of its pages must reach its parent's pages: equal sections stay, thousands of user names do not
PSEUDO = 4.0  # weight of the wider template in a smoothed purity, in pages
ALIKE = 2.0  # standard errors within which sibling branches count as similar


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits a page and its verdict, or nulls.

    A rule is a host and the start of a path, as in ``example.org/es/``; it fits
    the host and its subdomains. The list is part of the plan, so keep it short.
    """
    def pick(value: int) -> Column:
        chosen = F.lit(None).cast("string")
        for rule in sorted(rules, key=lambda r: len(r[0])):
            site, slash, start = rule[0].partition("/")
            fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
            chosen = F.when(fits, F.lit(rule[value])).otherwise(chosen)
        return chosen

    return pick(0), pick(1)


def frequent(counts: DataFrame, parent: list[str]) -> DataFrame:
    """The rows of ``counts`` (``parent``, ``segment``, ``n`` pages) whose segments are common below their parent."""
    totals = counts.groupBy(*parent).agg(F.sum("n").alias("pages"))
    return counts.where(F.col("n") >= KEEP_PAGES).join(totals, parent).where(KEEP_FACTOR * F.col("n") * F.col("n") >= F.col("pages"))


def templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` and ``branch`` (the template without its last segment) to rows with ``host`` and ``path``.

    Goes down the tree one level at a time; each level is one count over all
    pages, so a host of any size is never gathered in one place.
    """
    spark = pages.sparkSession
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    placed = pages.withColumn("segments", segments).withColumn("template", F.lit("")).withColumn("branch", F.lit(""))
    placed = materialize(placed, run_dir(spark, "url-segments"))
    depth = placed.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(depth, LEVELS)):
        placed = placed.withColumn("segment", F.get("segments", F.lit(level)))
        inner = placed.where(F.col("segment").isNotNull())
        on_host = inner.groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("n"))
        kept = frequent(on_host, ["host", "template"]).select("host", "template", "segment", F.lit(True).alias("kept"))
        # A section that other hosts have too is known by its name where it is small. Numbers that
        # count up on every host have about one page on each and are no sections.
        everywhere = on_host.groupBy("template", "segment").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts"))
        known = frequent(everywhere, ["template"]).where("n >= 2 * hosts").select("template", "segment", F.lit(True).alias("known"))
        named = small_side_join(placed, kept, ["host", "template", "segment"], ["path"], how="left")
        named = small_side_join(named, known, ["template", "segment"], ["path"], how="left")
        step = F.concat("template", F.lit("/"), F.when(F.coalesce("kept", "known"), F.col("segment")).otherwise("*"))
        placed = (named.withColumn("branch", F.when(F.col("segment").isNull(), F.col("branch")).otherwise(F.col("template")))
                  .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(step))
                  .drop("kept", "known", "segment"))
        placed = materialize(placed, run_dir(spark, "url-templates"))
    deeper = F.size("segments") > LEVELS
    return (placed.withColumn("branch", F.when(deeper, F.col("template")).otherwise(F.col("branch")))
            .withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("segments"))


def purities(placed: DataFrame) -> DataFrame:
    """``purity`` of every (host, template): the smoothed share of its labelled pages that are allowed.

    Sibling templates whose shares differ from their branch's by less than
    :data:`ALIKE` standard errors are merged and judged together.
    """
    allowed = F.sum(F.when(F.col("label") == "allow", 1).otherwise(0)).alias("good")
    labelled = F.count("label").alias("labelled")
    by_host = placed.groupBy("host", "branch", "template").agg(allowed, labelled)
    sums = [F.sum("good").alias("good"), F.sum("labelled").alias("labelled")]
    rename = lambda df, name: df.withColumnRenamed("good", f"{name}_good").withColumnRenamed("labelled", f"{name}_labelled")
    everywhere = rename(by_host.groupBy("template").agg(*sums), "wide")
    good, known = (n or 0 for n in placed.agg(allowed, labelled).first())
    overall = (good + 1) / (known + 2)
    branches = rename(by_host.groupBy("host", "branch").agg(*sums), "branch")
    smooth = lambda good, n, prior: (F.col(good) + PSEUDO * prior) / (F.col(n) + PSEUDO)

    rated = by_host.join(branches, ["host", "branch"])
    mean = (F.col("branch_good") + 1) / (F.col("branch_labelled") + 2)
    off = F.when(F.col("labelled") > 0, (F.col("good") / F.col("labelled") - mean)
                 / F.sqrt(mean * (1 - mean) / F.col("labelled"))).otherwise(0.0)
    rated = rated.withColumn("side", F.when(off > ALIKE, 1).when(off < -ALIKE, -1).otherwise(0))
    merged = rename(rated.where("labelled > 0").groupBy("host", "branch", "side").agg(*sums), "merged")
    count = lambda name: F.coalesce(F.when(F.col("labelled") > 0, F.col(name)), F.lit(0))
    return (rated.join(merged, ["host", "branch", "side"], "left").join(everywhere, "template")
            .withColumn("merged_good", count("merged_good")).withColumn("merged_labelled", count("merged_labelled"))
            .withColumn("prior", smooth("wide_good", "wide_labelled", F.lit(overall)))
            .select("host", "template", smooth("merged_good", "merged_labelled", F.col("prior")).alias("purity")))


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url",
          key: str = "page_id", least_purity: float = 0.5) -> DataFrame:
    """``key``, host, path, rule, verdict, template and purity of every page.

    The verdict is the longest fitting rule's; elsewhere a page is blocked if
    its template's purity is below ``least_purity``. Null URLs and those without
    ``://`` have an empty host and path and are judged by the empty template.
    Repeated rows stay; without any label every page is allowed.
    """
    host, path = parts(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    placed = templates(rows.withColumn("rule", rule).withColumn("label", verdict))
    known = materialize(purities(placed), run_dir(pages.sparkSession, "template-purity"))
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return (small_side_join(placed, known, ["host", "template"], ["path"])
            .select(key, "host", "path", "rule", F.coalesce("label", learned).alias("verdict"), "template", "purity"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL."""
    return judge(read_table(spark, data_dir, "pages"))
