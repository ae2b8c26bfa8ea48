"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees, grown on labelled documents, propose rules: each path from a root
is a conjunction such as "few different words and many symbols".  A logistic
regression with a lasso penalty over all rules keeps the few that matter, and
those become one Spark column expression that scores a document from its
statistics.

Defined cases: a null or empty text has statistics of zero and gets a score like
any other; labels that are null, or that name no document, are ignored; without
labels of both kinds every score is the share of good labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.tables import fold, read_table, saved, text_function

TREES, DEPTH, LASSO = 12, 3, 1e-3
GOOD_FROM = 0.3
STATISTICS = [
    "n_words", "word_length", "different_words", "most_frequent_word", "repeated_neighbours",
    "symbols", "marks", "capitals", "digits", "equal_lines",
]
SYMBOLS, MARKS, DIGITS = b"#*$%&|<>", b".,;:!?", b"0123456789"
CAPITALS = bytes(range(65, 91))
CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)")


def statistics(text: str) -> list[float]:
    """STATISTICS of a whole text; shares are of its words, characters or lines."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, size = max(len(words), 1), max(len(raw), 1)
    counts = Counter(words)
    share = lambda letters: (len(raw) - len(raw.translate(None, letters))) / size
    return [
        float(len(words)), sum(map(len, words)) / n, len(counts) / n, max(counts.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        share(SYMBOLS), share(MARKS), share(CAPITALS), share(DIGITS), 1 - len(set(lines)) / max(len(lines), 1),
    ]


def tree_rules(description: str) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path of the trees as (statistic, comparison, limit) conditions, from a forest's description."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            depth, condition = len(found[1]), (int(found[2]), found[3], float(found[4]))
            path = [step for step in path if step[0] < depth] + [(depth, condition)]
            rules[tuple(condition for _, condition in path)] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


def rule_column(rule: tuple[tuple[int, str, float], ...], values: Column) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    tests = [values[i] <= limit if compare == "<=" else values[i] > limit for i, compare, limit in rule]
    return reduce(Column.__and__, tests).cast("double")


def fit_quality(examples: DataFrame) -> Column:
    """The score as a column expression over `statistics`, learned from `examples` (statistics, quality)."""
    n, good = examples.agg(F.count(F.lit(1)), F.count_if(F.col("quality") > 0)).first()
    if good in (0, n):
        return F.lit(good / n if n else 0.0)
    labelled = examples.select((F.col("quality") > 0).cast("double").alias("label"), "statistics")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird")
    trees = forest.fit(labelled.withColumn("features", array_to_vector("statistics")))
    rules = tree_rules(trees.toDebugString)
    if not rules:
        return F.lit(good / n)
    held = array_to_vector(F.array(*[rule_column(rule, F.col("statistics")) for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60)
    weights = lasso.fit(labelled.select("label", held.alias("features")))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, weights.coefficients) if weight]
    total = reduce(Column.__add__, [rule_column(rule, F.col("statistics")) * weight for rule, weight in kept], F.lit(float(weights.intercept)))
    return 1 / (1 + F.exp(-total))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels (`held_out`) is kept from learning."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    measured = documents.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), text_function(statistics, "array<double>")(F.col("text")).alias("statistics")
    )
    measured = saved(measured, "text-statistics")
    marks = labels.filter("quality is not null").select("doc_id", "quality").distinct()
    examples = saved(measured.filter("not held_out").join(marks, "doc_id").select("statistics", "quality"), "quality-examples")
    scored = measured.select("doc_id", "held_out", fit_quality(examples).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
