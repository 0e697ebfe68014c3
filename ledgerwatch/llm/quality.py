"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow boosted trees propose rules: the conditions on the way to any of their nodes.  A lasso
logistic regression over the rules drops most of them, and the rest becomes one Spark expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.statistics import STATISTICS
from ledgerwatch.session import stored

MOST_LABELS = 20_000
"""Labelled rows used for fitting, chosen by a hash of their id."""

_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
Rule = tuple[tuple[str, str, float], ...]


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is a conjunction of (statistic, ``<=`` or ``>``, value)."""

    intercept: float
    rules: list[tuple[Rule, float]] = field(default_factory=list)

    def score(self) -> Column:
        """The chance of label 1 as an expression over the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-total))


def condition(rule: Rule) -> Column:
    out = F.lit(True)
    for name, sign, value in rule:
        out = out & ((F.col(name) <= value) if sign == "<=" else (F.col(name) > value))
    return out


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rule of every node below the root, from a tree's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := _CONDITION.match(line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            rules.add(tuple(sorted({c for _, c in path})))
    return rules


def fit_rules(labelled: DataFrame, label: str = "label", n_trees: int = 20, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble on rows of ``STATISTICS`` with a 0/1 label.

    Rows with another label are ignored.  With one label only, or no rows at all, the score is
    constant: the share of label 1, moved slightly towards one half.
    """
    rows = stored(labelled.where(F.col(label).isin(0, 1))
                  .select(*STATISTICS, F.col(label).cast("double").alias("label")), "quality-sample")
    n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        share = (ones + 1) / (n + 2)
        return RuleEnsemble(_logit(share))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    trees = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, subsamplingRate=0.7, minInstancesPerNode=10,
                          seed=seed).fit(vectors).trees
    rules = sorted(set().union(*[tree_rules(t.toDebugString, STATISTICS) for t in trees]))
    if not rules:
        return RuleEnsemble(_logit((ones + 1) / (n + 2)))
    holds = F.array(*[condition(r).cast("double") for r in rules])
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False).fit(
        rows.select("label", array_to_vector(holds).alias("features")))
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(float(model.intercept), [(r, w) for r, w in zip(rules, weights) if w])


def _logit(share: float) -> float:
    from math import log

    return log(share / (1 - share))


def label_sample(labels: DataFrame, label: str, most: int = MOST_LABELS) -> DataFrame:
    """At most ``most`` rows of ``(doc_id, label)``: known labels of distinct documents, by a hash of the id."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
