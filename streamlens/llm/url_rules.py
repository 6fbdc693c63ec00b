"""URL filtering by explicit rules and by mined association rules.

Explicit rules name a host with all its subdomains and the start of a path.
What they decide labels the URLs that they fit.  FP-growth mines which
combinations of URL parts go with a label; combinations that are frequent and
certain enough judge all other URLs.  An inverted index finds them: every
combination is filed under one of its parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.columns import lookup, stored

ALLOW, BLOCK = "allow", "block"

# (verdict, host, path): rules that hold before any that are mined.
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Share of labelled URLs that have a mined combination, and of those with it that have its label.
SUPPORT, CONFIDENCE = 0.01, 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def explicit_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does.  Of equally long ones the longer host wins."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_parts(host: Column, path: Column) -> Column:
    """Distinct parts of a URL: names in its host, directories and file ending of its path."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    ending = F.concat(F.lit("ending:"), F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))
    return F.array_distinct(F.filter(F.concat(names, steps, F.array(ending)), lambda x: ~x.endswith(":")))


def parts_together(labelled: DataFrame, support: float = SUPPORT) -> dict[str, str]:
    """Parts that stand in exactly the same URLs as another one, each with the part that it goes by.

    Only parts that are frequent enough for a rule count, of which there are at
    most one per ``support`` and per part of a mean URL.
    """
    seen = labelled.select(F.explode("parts").alias("part"), F.xxhash64("parts").cast("decimal(20,0)").alias("url"))
    counted = seen.groupBy("part").agg(F.count("*").alias("n"), F.sum("url").alias("urls"))
    frequent = counted.filter(F.col("n") >= F.lit(support * labelled.count()))
    groups = frequent.groupBy("n", "urls").agg(F.array_sort(F.collect_list("part")).alias("parts")).filter(F.size("parts") > 1)
    return {part: group[0] for (group,) in groups.select("parts").collect() for part in group[1:]}


def merged_parts(parts: Column, together: dict[str, str]) -> Column:
    """``parts`` with those that go by another part named like that one."""
    if not together:
        return parts
    names = F.create_map(*[F.lit(x) for pair in together.items() for x in pair])
    return F.array_distinct(F.transform(parts, lambda x: F.coalesce(F.try_element_at(names, x), x)))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Combinations of URL parts that go with a verdict: parts, verdict, confidence, support.

    ``labelled`` has parts and verdict.  A combination is left out if a
    smaller one inside it is at least as certain of the same verdict.  At most
    one combination per ``support`` and per subset of a URL's parts can be
    frequent, so the result does not grow with the input.
    """
    label = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.select(F.array_append("parts", label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    certain = model.associationRules.filter(F.col("consequent")[0].startswith("verdict:"))
    rules = stored(
        certain.select(
            F.array_sort("antecedent").alias("parts"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support"
        ).filter(~F.exists("parts", lambda x: x.startswith("verdict:"))),
        "mined-rules",
    )
    wider = rules.select(F.col("parts").alias("fewer"), F.col("verdict"), F.col("confidence").alias("certain"), F.explode("parts").alias("part"))
    inner = rules.withColumn("part", F.explode("parts")).join(wider, ["part", "verdict"])
    smaller = (F.size("fewer") < F.size("parts")) & (F.size(F.array_except("fewer", "parts")) == 0) & (F.col("certain") >= F.col("confidence"))
    return rules.join(inner.filter(smaller).select("parts", "verdict").distinct(), ["parts", "verdict"], "left_anti")


def judge_parts(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """The verdict (parts, mined) of the most certain mined rule for each distinct set of parts that has one.

    A rule is filed under its rarest part, so that a common part does not
    bring up every rule.  Equally certain rules go by support, then ``block``
    before ``allow``.
    """
    filed = mined.withColumn("part", F.explode("parts"))
    spread = filed.groupBy("part").agg(F.count("*").alias("rules"))
    index = filed.join(spread, "part").groupBy(F.col("parts").alias("needs"), "verdict", "confidence", "support").agg(F.min_by("part", F.struct("rules", "part")).alias("part"))
    asked = urls.select("parts").distinct().withColumn("part", F.explode("parts"))
    hits = asked.join(F.broadcast(index), "part").filter(F.size(F.array_except("needs", "parts")) == 0)
    return hits.groupBy("parts").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = ALLOW) -> DataFrame:
    """``urls`` with host, path, ``rule`` (the explicit one that fits, else null) and ``verdict``.

    A URL that neither an explicit nor a mined rule fits gets ``default``, as
    do null URLs and those without ``://``, whose host and path are empty.
    A column of ``urls`` with one of the new names gives way to the new one.
    """
    # The caller's columns stay packed, so none of their names can meet one used here.
    split = urls.select(F.struct("*").alias("row"), "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = split.withColumn("found", explicit_rule(F.col("host"), F.col("path"), rules)).select("*", "found.rule", "found.verdict")
    # Only parts that mined rules use tell URLs apart; page numbers and the like do not.
    parts = url_parts(F.col("host"), F.col("path"))
    labelled = found.filter("rule IS NOT NULL").select(parts.alias("parts"), "verdict")
    # The folders of a long path that many URLs share would make a combination for each of their subsets.
    together = parts_together(labelled)
    parts = merged_parts(parts, together)
    mined = mine_rules(labelled.withColumn("parts", merged_parts(F.col("parts"), together)))
    used = [r[0] for r in mined.select(F.explode("parts")).distinct().collect()]
    known = F.array_sort(F.array_intersect(parts, F.array(*map(F.lit, used)) if used else F.array().cast("array<string>")))
    # Decided URLs stand for themselves in the join, so that they do not meet under one key.
    open_ = found.withColumn("parts", F.when(F.col("rule").isNull(), known).otherwise(F.array("url")))
    verdicts = lookup(stored(judge_parts(open_.filter("rule IS NULL"), mined), "verdicts"))
    judged = open_.join(verdicts, "parts", "left")
    own = [F.col("row")[c].alias(c) for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*own, "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
