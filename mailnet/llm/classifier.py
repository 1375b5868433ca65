"""A sparse ensemble of readable rules that scores text quality.

Shallow trees over counts of each text propose conjunctive rules, lasso
logistic regression keeps and weighs a few of them, and the result is one
Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet import storage

#: Statistics of a text, as SQL over the counts of ``measures.measure_texts``.
STATISTICS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "line_words": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model over rules: SQL conditions on the statistics, with their weights."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Probability of label 1, from the columns the conditions name."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(
    examples: DataFrame, statistics: list[str], max_examples: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001
) -> RuleEnsemble:
    """Learn rules from ``examples``: the ``statistics`` columns and ``label`` (0 or 1).

    At most ``max_examples`` rows are used, chosen by hash. Rows with a null
    label are left out; null statistics count as 0. With one label only, the
    ensemble has no rule and gives that label's probability with one example
    of the other label added; without examples it gives one half.
    """
    spark = examples.sparkSession
    chosen = examples.where("label is not null").select(*statistics, F.col("label").cast("double").alias("label")).fillna(0)
    chosen = chosen.orderBy(F.xxhash64(*statistics), "label").limit(max_examples)
    chosen = storage.write_table(chosen, storage.fresh_dir(spark, "rule-examples")).coalesce(1)
    counts = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(counts) < 2:
        odds = (counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)
        return RuleEnsemble(math.log(odds), {})
    features = VectorAssembler(inputCols=statistics, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7).fit(features.transform(chosen))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, statistics)})
    matched = chosen.select("label", F.array(*(F.expr(r).cast("double") for r in rules)).alias("fits"))
    matched = storage.write_table(matched, storage.fresh_dir(spark, "rule-matches")).select("label", array_to_vector("fits").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False).fit(matched.coalesce(1))
    return RuleEnsemble(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def tree_rules(printed: str, statistics: list[str]) -> list[str]:
    """The path to every node below the root of a printed tree, as SQL conditions."""
    path: list[tuple[int, str]] = []
    rules = []
    for line in printed.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{statistics[int(m[2])]} {m[3]} {float(m[4])!r}D")]
            rules.append(" AND ".join(sorted({c for _, c in path})))
    return rules
