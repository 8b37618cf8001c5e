"""Text quality by a sparse ensemble of rules over text statistics.

Small decision trees are grown on a bounded labelled sample.  Every path from a
root to a node is a rule, a conjunction of limits on statistics such as the
share of distinct words.  A logistic regression with a lasso penalty keeps the
few rules that matter and weighs them.  The result is plain data that compiles
to one Spark column expression, so scoring needs neither a model object nor
Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import stored
from isobar.llm.toxicity import labelled_sample

#: One condition is (statistic, whether it must be at most the limit, limit).
Condition = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text; a NULL or empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    lines = F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "characters": F.length(text).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.length(text) / F.size(lines),
        "capitals": share("[A-Z]"),
        "digits": share("[0-9]"),
        "stops": share("[.,;:?]"),
        "exclamations": share("!"),
        "signs": share(r"[|#*&$%<>{}\\=_~^@+]"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the intercept of their log odds."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of the label as an expression over the statistics' columns."""
        odds = F.lit(self.intercept)
        for conditions, weight in self.rules:
            odds = odds + F.when(holds(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def holds(conditions: tuple[Condition, ...]) -> Column:
    met = F.lit(True)
    for name, at_most, limit in conditions:
        met = met & ((F.col(name) <= limit) if at_most else (F.col(name) > limit))
    return met


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The path to every node of the trees that ``toDebugString`` describes."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3] == "<=", float(found[4])))]
            rules.add(tuple(sorted(c for _, c in path)))
    return rules


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_examples: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from up to ``max_examples`` labelled documents, chosen by hash.

    With no example, or examples of one label only, the model has no rules and
    gives the smoothed share of the label.
    """
    sample = F.broadcast(labelled_sample(labels, label, max_examples))
    measured = docs.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["doc_id"]).select(F.col("label").cast("double"), "text")
    named = statistics(F.col("text"))
    names = list(named)
    examples = stored(measured.select("label", *(c.alias(n) for n, c in named.items())), "examples").coalesce(4).cache()
    positive, total = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if positive in (0, total):
        return RuleModel((), math.log((positive + 0.5) / (total - positive + 0.5)))
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(examples)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=11)
    rules = sorted(tree_rules(forest.fit(vectors).toDebugString, names))
    if not rules:
        return RuleModel((), math.log(positive / (total - positive)))
    met = examples.select("label", F.array(*(holds(r).cast("double") for r in rules)).alias("met"))
    from pyspark.ml.functions import array_to_vector

    met = met.select("label", array_to_vector("met").alias("rules")).cache()
    lasso = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(met)
    met.unpersist()
    examples.unpersist()
    weighted = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleModel(weighted, float(lasso.intercept))


def quality(docs: DataFrame, model: RuleModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and the text's statistics.

    NULL and empty texts are scored by their statistics, which are zero.
    Repeated rows are scored alike, other columns are ignored, and an empty
    table gives an empty result.
    """
    measured = docs.select(F.col(id_column).alias("doc_id"), *(c.alias(n) for n, c in statistics(F.col(text_column)).items()))
    return measured.select("doc_id", model.score().alias("score"), *measured.columns[1:])
