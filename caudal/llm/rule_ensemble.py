"""A quality classifier of few readable rules over text statistics.

Boosted shallow trees are grown on labelled documents, every path of every tree
becomes a conjunction of comparisons, and a lasso logistic regression keeps the
few rules that matter.  The result is one Spark column expression, so scoring
any number of documents needs neither a model object nor Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.statistics import RATIOS, text_statistics
from caudal.llm.storage import stored

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    weight: float

    def text(self) -> str:
        return " and ".join(f"{name} {op} {limit:g}" for name, op, limit in self.conditions)


def matches(conditions: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for name, op, limit in conditions:
        out = out & (F.col(name) <= limit if op == "<=" else F.col(name) > limit)
    return out


def tree_paths(node, names: list[str], path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """Every path from the root of a tree to an inner or leaf node, as conditions."""
    found = {path} if path else set()
    if node.subtreeDepth() == 0:
        return found
    split = node.split()
    name, limit = names[split.featureIndex()], float(split.threshold())
    return (
        found
        | tree_paths(node.leftChild(), names, (*path, (name, "<=", limit)))
        | tree_paths(node.rightChild(), names, (*path, (name, ">", limit)))
    )


def with_ratios(stats: DataFrame, *keep: str) -> DataFrame:
    return stats.select(*keep, *(F.expr(sql).cast("double").alias(name) for name, sql in RATIOS.items()))


def fit_rules(examples: DataFrame, trees: int = 10, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> tuple[float, list[Rule]]:
    """Intercept and weighted rules learnt from rows of the RATIOS and ``label`` (0 or 1).

    With labels of one kind only, there is no rule and the intercept alone
    states that kind.
    """
    kinds = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(kinds) < 2:
        return (4.0 if kinds == {1.0} else -4.0 if kinds else 0.0), []
    names = list(RATIOS)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, labelCol="label").fit(vectors)
    paths = sorted(set().union(*(tree_paths(t._call_java("rootNode"), names) for t in model.trees)))
    if not paths:
        return 0.0, []
    coded = examples.select("label", *(matches(p).cast("double").alias(f"r{i}") for i, p in enumerate(paths)))
    coded = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="features").transform(coded)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False).fit(coded)
    return float(fitted.intercept), [Rule(p, float(w)) for p, w in zip(paths, fitted.coefficients) if w]


def score(intercept: float, rules: list[Rule]) -> Column:
    """Chance of label 1, from columns named as the RATIOS."""
    total = F.lit(intercept)
    for rule in rules:
        total = total + F.when(matches(rule.conditions), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, which training never sees; a null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids outside the held-out third, as (id, label), drawn by a hash of the id.

    An id with several labels has their mean, rounded.
    """
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~is_held_out(F.col(id_col)))
    each = usable.groupBy(F.col(id_col).alias("id")).agg(F.round(F.avg(label_col)).alias("label"))
    return each.orderBy(F.xxhash64("id"), "id").limit(most)


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_examples: int = 20_000) -> DataFrame:
    """Per row of ``docs``: id, ``held_out``, ``score`` and ``predicted`` (score of 0.5 or more).

    The rules are fitted on at most ``most_examples`` labelled documents that
    are not held out.  Null texts are scored as empty ones.
    """
    chosen = stored(labelled_sample(labels, id_col, "quality", most_examples), "labels")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # bounded by most_examples rows of two numbers
    known = texts.join(F.broadcast(chosen), "id")
    examples = stored(with_ratios(text_statistics(known, "text", ["id", "label"]), "label"), "examples")
    intercept, rules = fit_rules(examples)
    scored = with_ratios(text_statistics(texts, "text", ["id"]), "id").select("id", score(intercept, rules).alias("score"))
    return scored.select(
        F.col("id").alias(id_col), is_held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


