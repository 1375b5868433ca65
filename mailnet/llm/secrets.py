"""Find credentials in every version of every file, scanning each content once.

A ledger, kept as a Parquet folder, records which content (by SHA-256) has been
scanned with which version of which rule. A run scans only the pairs the
ledger lacks, appends them in one write, and joins the findings back to every
path that holds the content. A copy of a file, or a file that moved, is never
scanned again; raising a rule's version scans all contents with that rule only.

Only built-in Spark expressions touch the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; ``group`` must have ``least`` characters.

    Matches are found leftmost first and never overlap; one whose group is too
    short is dropped after it has been found.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Formats that carry their own marker.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]{1,64}:([^\s/:@]{3,64})@", 1, 3),
)
RULES = BASE_RULES + MARKED_RULES

_FINDING = "struct<rule:string,start:int,end:int>"
_LEDGER = f"blob_id binary, rules array<string>, findings array<{_FINDING}>"


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path, blob_id, findings`` for every row of ``versions`` (``path, text``).

    ``findings`` holds ``kind, start, end`` in code points, end exclusive, by
    start and then in the order of ``rules``; it is empty where nothing was
    found. A null text counts as empty. Every row gives one row, also where
    paths repeat or are null. Other columns are ignored. ``ledger`` is a folder
    that this function creates or extends.
    """
    spark = versions.sparkSession
    wanted = F.array(*(F.lit(r.key) for r in rules))
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob_id", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(_LEDGER).parquet(ledger)

    # One path stands for each content, so a text held by many paths is read once.
    seen = known.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    chosen = texts.groupBy("blob_id").agg(F.min("path").alias("chosen")).join(seen, "blob_id", "left")
    missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    chosen = chosen.select(F.col("blob_id").alias("id"), "chosen", missing.alias("rules")).where(F.size("rules") > 0)
    same = (F.col("blob_id") == F.col("id")) & F.col("path").eqNullSafe(F.col("chosen"))
    unseen = texts.join(chosen.hint("shuffle_hash"), same)
    _found_in(unseen, rules).write.mode("append").parquet(ledger)

    place = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))))
    known = spark.read.schema(_LEDGER).parquet(ledger).select("blob_id", F.inline("findings"))
    known = known.where(F.col("rule").isin([r.key for r in rules])).distinct()
    known = known.select("blob_id", F.struct("start", place[F.col("rule")].alias("place"), F.substring_index("rule", "@", 1).alias("kind"), "end").alias("f"))
    findings = F.transform(F.sort_array(F.collect_list("f")), lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    by_blob = known.groupBy("blob_id").agg(findings.alias("findings"))
    return texts.select("path", "blob_id").join(by_blob, "blob_id", "left").select(
        "path", "blob_id", F.coalesce("findings", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("findings")
    )


def span_list(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _found_in(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``texts`` (``blob_id, rules, text``; each blob once).

    A text is cut at the matches of a rule. Only the lengths of the pieces are
    passed on, one row per match, and their running sum gives the positions.
    """
    sizes = F.array(*(
        F.when(F.array_contains("rules", r.key) & F.col("text").rlike(r.pattern), F.struct(F.lit(r.key).alias("rule"), _lengths(F.col("text"), r).alias("parts")))
        for r in rules
    ))
    rows = texts.select("blob_id", "rules", F.filter(sizes, lambda x: x.isNotNull()).alias("sizes"))
    rows = rows.select("blob_id", "rules", F.explode_outer("sizes").alias("x")).select("blob_id", "rules", "x.rule", F.posexplode_outer("x.parts").alias("n", "part"))
    so_far = Window.partitionBy("blob_id", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.col("part.match")).over(so_far).cast("int")
    rows = rows.select("blob_id", "rules", F.struct("rule", (end - F.col("part.match")).alias("start"), end.alias("end")).alias("finding"), "part.good")
    return rows.groupBy("blob_id").agg(
        F.first("rules").alias("rules"), F.collect_list(F.when(F.col("good"), F.col("finding"))).cast(f"array<{_FINDING}>").alias("findings"))


def _lengths(text: Column, rule: Rule) -> Column:
    """Per match of a rule: the characters since the last match and in it, and whether its group is long enough."""
    matches = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    size = lambda parts: F.transform(parts, lambda x: F.length(x))
    parts = F.arrays_zip(size(F.split(text, rule.pattern, -1)).alias("gap"), size(matches(0)).alias("match"), size(matches(rule.group)).alias("value"))
    return F.transform(
        F.filter(parts, lambda p: p["match"].isNotNull()),  # the text after the last match follows
        lambda p: F.struct(p["gap"].alias("gap"), p["match"].alias("match"), (p["value"] >= rule.least).alias("good")),
    )
