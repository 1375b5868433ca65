"""Judge URLs by host and path rules, and the rest by boosted trees on the URL's form.

URLs that a rule decides serve as labelled examples. The trees see only
lexical features: lengths, path depth, share of digits, character entropy,
number of parameters and how often rules block other URLs with the same host
ending.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet import storage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digit_share",
    "entropy", "parameters", "dashes", "suffix_rate", "domain_rate",
)


@dataclass(frozen=True)
class UrlRule:
    """``host/path`` and what happens to URLs on that host or below it whose path starts so."""

    where: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.where.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return on_host & F.col("path").startswith(slash + path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], max_examples: int = 20_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages`` (``page_id, url``).

    The longest fitting rule decides; ``block_score`` is then null. For the
    rest, trees trained on at most ``max_examples`` URLs that rules decide
    give the probability of ``block``, which is the verdict from 0.5 up. If
    rules decide no URL, or all alike, that verdict (or ``allow``) holds for
    all others. A null URL has an empty host and path and is judged like any
    other. Other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.where))
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), r.where) for r in ordered))
    verdict = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), r.verdict) for r in ordered))
    urls = urls.select("*", rule.alias("rule"), verdict.alias("ruled"))

    spread = F.xxhash64("url", "page_id")
    examples = urls.where("ruled is not null").orderBy(spread, "url").limit(max_examples)
    examples = examples.select(*_lexical(), "host", (F.col("ruled") == "block").cast("double").alias("label"))
    examples = storage.write_table(examples, storage.fresh_dir(pages.sparkSession, "url-examples"))
    classes = [r["label"] for r in examples.select("label").distinct().collect()]
    if len(classes) < 2:
        only = "block" if classes == [1.0] else "allow"
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("block_score"))

    ruled = urls.where("ruled is not null").select("host", (F.col("ruled") == "block").cast("long").alias("blocked"))
    rates = {}
    for name, labels in (("suffix", 1), ("domain", 2)):
        counts = ruled.groupBy(F.substring_index("host", ".", -labels).alias(name)).agg(F.sum("blocked").alias(f"{name}_blocked"), F.count("*").alias(f"{name}_n"))
        rates[name] = storage.write_table(counts, storage.fresh_dir(pages.sparkSession, f"url-{name}-counts"))

    def with_rates(df: DataFrame, blocked: Column, known: int) -> DataFrame:
        """Add all features; a URL that a rule decides (``known``) is left out of its own rates."""
        df = df.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2))
        for name, counts in rates.items():
            df = df.join(counts, name, "left").fillna(0, [f"{name}_blocked", f"{name}_n"])
            df = df.withColumn(f"{name}_rate", (F.col(f"{name}_blocked") - blocked + 1) / (F.col(f"{name}_n") - known + 2))
        return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(df)

    training = with_rates(examples, F.col("label"), 1).select("features", "label")
    training = storage.write_table(training, storage.fresh_dir(pages.sparkSession, "url-training"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(training.coalesce(1))
    open_urls = with_rates(urls.where("ruled is null").select("page_id", "host", "path", "rule", *_lexical()), F.lit(0), 0)
    score = vector_to_array("probability")[1]
    scored = model.transform(open_urls).select("page_id", "host", "path", "rule", F.when(score >= 0.5, "block").otherwise("allow").alias("verdict"), score.alias("block_score"))
    ruled = urls.where("ruled is not null").select("page_id", "host", "path", "rule", F.col("ruled").alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    return ruled.unionByName(scored)


def _lexical() -> list[Column]:
    url, n = F.col("url"), F.length("url")
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    times = F.transform(F.array_distinct(F.split(url, "")), lambda c: n - F.length(F.replace(url, c, F.lit(""))))
    total = F.aggregate(F.filter(times, lambda t: t > 0), F.lit(0.0), lambda s, t: s + t * F.log2(t.cast("double")))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return [
        n.cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"), count(F.col("path"), "/").cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.when(n > 0, count(url, "[0-9]") / n).otherwise(0.0).alias("digit_share"),
        F.when(n > 0, F.log2(n.cast("double")) - total / n).otherwise(0.0).alias("entropy"),
        F.when(query == "", 0.0).otherwise(count(query, "&") + 1.0).alias("parameters"),
        count(url, "-").cast("double").alias("dashes"),
    ]
