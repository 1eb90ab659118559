"""Risk classifier: exact stratified split, balanced weights, multinomial
logistic regression, scoring and holdout evaluation.

Split at scale. Taking the first rows of each class by a seeded hash with a
window per class would put a whole class (the safe class is almost half the
posts) on one task. Instead rows fall into hash buckets; whole buckets are
taken while they fit the class quota, and only the one boundary bucket per
class is ranked row by row. Which rows are held out depends only on the
seed and content_id.

Training vectors are built in the JVM: ``CountVectorizerModel`` with the
fitted vocabulary counts terms, ``ElementwiseProduct`` applies the IDF and
``Normalizer`` scales to unit length, which equals the postings of the
feature jobs. The vocabulary is capped, so the vocabulary list and IDF
vector handed to these transformers have a fixed size bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.rules import route_action
from riskloom.functions.text import combined_text, tokens, unigrams_and_bigrams
from riskloom.operators import features

#: Training rows that one task holds in memory over all iterations.
ROWS_PER_TASK = 500_000


# ---------------------------------------------------------------- split


def holdout_quotas(class_counts: DataFrame, test_size: float = 0.25) -> DataFrame:
    """(manual_label, n, quota): ceil(test_size * n) holdout rows shared by largest remainder."""
    total = class_counts.agg(F.sum("n").alias("total"))
    # Both sides are class-sized: one row per class against one total.
    c = class_counts.crossJoin(total)
    h = F.ceil(F.lit(test_size) * F.col("total")).cast("long")
    c = c.withColumn("h", h).withColumn("base", F.floor(F.col("h") * F.col("n") / F.col("total")).cast("long")) \
        .withColumn("rem", (F.col("h") * F.col("n")) % F.col("total"))
    order = Window.orderBy(F.col("rem").desc(), F.col("manual_label").asc())
    missing = F.col("h") - F.sum("base").over(Window.partitionBy(F.lit(1)))
    c = c.withColumn("missing", missing).withColumn("pos", F.row_number().over(order))
    return c.select("manual_label", "n",
                    (F.col("base") + F.when(F.col("pos") <= F.col("missing"), 1).otherwise(0)).alias("quota"))


def stratified_split(content: DataFrame, test_size: float = 0.25, seed: int = 42,
                     buckets: int = 1024) -> DataFrame:
    """content_id, manual_label, split ('train' or 'holdout') with exact per-class holdout sizes."""
    keyed = content.select(
        "content_id", "manual_label",
        F.xxhash64(F.lit(seed), F.lit("split"), F.col("content_id")).alias("h"),
    ).withColumn("bucket", F.pmod(F.col("h"), F.lit(buckets)))
    per_bucket = keyed.groupBy("manual_label", "bucket").agg(F.count(F.lit(1)).alias("bn"))
    class_counts = per_bucket.groupBy("manual_label").agg(F.sum("bn").alias("n"))
    singles = class_counts.where(F.col("n") < 2).limit(1).collect()
    if singles:
        raise ValueError(f"class {singles[0]['manual_label']!r} has a single row; cannot stratify")
    quotas = holdout_quotas(class_counts, test_size)
    # Table of (class, bucket): at most classes * buckets rows.
    before = F.coalesce(F.sum("bn").over(
        Window.partitionBy("manual_label").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    plan = per_bucket.withColumn("before", before).join(quotas.select("manual_label", "quota"), "manual_label")
    plan = plan.withColumn(
        "state",
        F.when(F.col("before") + F.col("bn") <= F.col("quota"), F.lit("holdout"))
        .when(F.col("before") >= F.col("quota"), F.lit("train"))
        .otherwise(F.lit("boundary")),
    ).select("manual_label", "bucket", "before", "quota", "state")
    rows = keyed.join(F.broadcast(plan), ["manual_label", "bucket"])
    settled = rows.where(F.col("state") != "boundary").select("content_id", "manual_label",
                                                              F.col("state").alias("split"))
    edge = rows.where(F.col("state") == "boundary")
    rank = F.row_number().over(Window.partitionBy("manual_label", "bucket").orderBy("h", "content_id"))
    edge = edge.withColumn("r", rank).select(
        "content_id", "manual_label",
        F.when(F.col("before") + F.col("r") <= F.col("quota"), "holdout").otherwise("train").alias("split"))
    return settled.unionByName(edge)


def stratified_folds(content: DataFrame, folds: int = 5, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """content_id, manual_label, fold (from 0); the folds' numbers of each label differ by at most one.

    Posts of a label are counted off in a seeded order. The order runs through hash buckets
    that are numbered one by one, so no task sees a whole label.
    """
    keyed = content.select("content_id", "manual_label", F.xxhash64(F.lit(seed), F.lit("fold"), F.col("content_id")).alias("h")) \
        .withColumn("bucket", F.pmod(F.col("h"), F.lit(buckets)))
    before = F.sum("n").over(Window.partitionBy("manual_label").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = keyed.groupBy("manual_label", "bucket").agg(F.count("*").alias("n")).select(
        "manual_label", "bucket", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("manual_label", "bucket").orderBy("h", "content_id")) - 1
    return keyed.withColumn("place", place).join(starts, ["manual_label", "bucket"]).select(
        "content_id", "manual_label", F.pmod(F.col("before") + F.col("place"), F.lit(folds)).cast("int").alias("fold"))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights of the training rows: N / (K * n_class)."""
    train = split.where(F.col("split") == "train")
    counts = train.groupBy("manual_label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("train_rows"), F.count(F.lit(1)).alias("classes"))
    # One row per class against one row of totals.
    return counts.crossJoin(totals).select(
        "manual_label", "n", (F.col("train_rows") / (F.col("classes") * F.col("n"))).alias("weight"))


# ---------------------------------------------------------------- vectors


def term_arrays(content: DataFrame) -> DataFrame:
    """Adds ``terms``; tokens are projected once because the n-gram expression reads them four times."""
    return content.withColumn("_toks", tokens(combined_text())) \
        .withColumn("terms", unigrams_and_bigrams(F.col("_toks"))).drop("_toks")


@dataclass
class TextModel:
    """A frozen vocabulary: terms by term_id and their IDF."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def from_vocab(cls, vocab: DataFrame) -> "TextModel":
        rows = vocab.select("term", "term_id", "idf").orderBy("term_id").collect()
        return cls([r["term"] for r in rows], [float(r["idf"]) for r in rows])

    def count(self, df_with_terms: DataFrame, out: str = "_tf") -> DataFrame:
        """SparseVectors of how often each known term occurs."""
        return CountVectorizerModel.from_vocabulary(self.terms, inputCol="terms", outputCol=out).transform(df_with_terms)

    def vectorize(self, df_with_terms: DataFrame, out: str = "features") -> DataFrame:
        """Unit-length TF-IDF SparseVectors, computed in the JVM."""
        scaled = ElementwiseProduct(scalingVec=DenseVector(self.idf), inputCol="_tf", outputCol="_tfidf")
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
        return norm.transform(scaled.transform(self.count(df_with_terms))).drop("_tf", "_tfidf")


def fit_text_model(content: DataFrame, max_features: int = 6000) -> tuple[TextModel, DataFrame]:
    vocab, _ = features.fitted_vocabulary(features.term_uses(content), content, max_features=max_features)
    return TextModel.from_vocab(vocab), vocab


# ---------------------------------------------------------------- training


@dataclass
class RiskModel:
    text: TextModel
    labels: list[str]
    lr: LogisticRegressionModel

    def coefficients(self, spark) -> DataFrame:
        """(label, term_id, weight) rows plus one intercept row per label (term_id null)."""
        import numpy as np

        matrix = self.lr.coefficientMatrix.toArray()
        intercepts = self.lr.interceptVector.toArray()
        if len(self.labels) == 2 and matrix.shape[0] == 1:
            matrix = np.vstack([np.zeros_like(matrix[0]), matrix[0]])
            intercepts = np.array([0.0, intercepts[0]])
        rows = []
        for k, label in enumerate(self.labels):
            rows += [(label, int(t), float(w)) for t, w in enumerate(matrix[k])]
            rows.append((label, None, float(intercepts[k])))
        return spark.createDataFrame(rows, "label string, term_id int, weight double")


def train_classifier(train_rows: DataFrame, weights: DataFrame, text: TextModel,
                     C: float = 1.0, max_iter: int = 1000, tol: float = 1e-5) -> RiskModel:
    """Weighted L2 logistic regression on manual_label.

    Minimises sum_i w_i * loss_i + ||W||^2 / (2C) with unpenalised intercepts
    on unscaled features: Spark's objective divided by sum_i w_i, so
    regParam = 1 / (C * sum_i w_i). Two classes use the binary form.
    """
    labels = sorted(r[0] for r in weights.select("manual_label").collect())
    index = F.array_position(F.array(*[F.lit(l) for l in labels]), F.col("manual_label")) - 1
    w = weights.select("manual_label", F.col("weight").alias("w"))
    data = text.vectorize(term_arrays(train_rows)).join(F.broadcast(w), "manual_label") \
        .select("features", index.cast("double").alias("label"), "w")
    total_weight = w.join(weights.select("manual_label", "n"), "manual_label") \
        .agg(F.sum(F.col("w") * F.col("n"))).first()[0]
    lr = LogisticRegression(
        family="binomial" if len(labels) == 2 else "multinomial",
        weightCol="w", regParam=1.0 / (C * total_weight), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    # Each solver iteration is one aggregate over the cached rows. A task per core keeps
    # its scheduling cost low; beyond ROWS_PER_TASK rows each, there are more tasks.
    rows = weights.agg(F.sum("n")).first()[0]
    tasks = max(data.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    data = data.repartition(tasks).persist()
    try:
        model = lr.fit(data)
    finally:
        data.unpersist()
    return RiskModel(text, labels, model)


def score_posts(model: RiskModel, content: DataFrame) -> DataFrame:
    """content_id, manual_label, risk_label, risk_score, recommended_action.

    The label is the most probable class (ties to the alphabetically first)
    and the score its probability rounded to 4 places. Posts without known
    terms are scored from the intercepts alone.
    """
    vec = model.text.vectorize(term_arrays(content))
    scored = model.lr.transform(vec.select("content_id", "manual_label", "features"))
    probs = vector_to_array(F.col("probability"))
    labels = F.array(*[F.lit(l) for l in model.labels])
    best = F.array_max(probs)
    label = F.element_at(labels, F.array_position(probs, best).cast("int"))
    out = scored.select("content_id", "manual_label", label.alias("risk_label"),
                        F.round(best, 4).alias("risk_score"))
    return out.withColumn("recommended_action", route_action(F.col("risk_label"), F.col("risk_score")))


# ---------------------------------------------------------------- evaluation


def confusion_matrix(scored_holdout: DataFrame, labels: list[str]) -> DataFrame:
    """(actual, predicted, n) over all K*K class pairs, zero-filled."""
    spark = scored_holdout.sparkSession
    classes = spark.createDataFrame([(l,) for l in labels], "actual string")
    grid = classes.crossJoin(classes.withColumnRenamed("actual", "predicted"))
    counts = scored_holdout.groupBy(F.col("manual_label").alias("actual"),
                                    F.col("risk_label").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    table = grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    # K x K rows for the model's K classes (its coefficient matrix is already
    # held on the driver). Computed once and kept as a local table, so the
    # report's several reads do not score the holdout again each time.
    return spark.createDataFrame(table.collect(), table.schema)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    return class_scores(confusion).select("label", *[F.round(c, 3).alias(c) for c in ("precision", "recall", "f1")], "support")


def class_scores(confusion: DataFrame) -> DataFrame:
    """The rows of ``classification_report`` before rounding."""
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
    by_actual = confusion.groupBy(F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"), correct.alias("tp"))
    by_pred = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("predicted_n"))
    per = by_actual.join(by_pred, "label")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select("label", precision.alias("p"), recall.alias("r"), "support")
    per = per.withColumn("f", F.coalesce(F.try_divide(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")),
                                         F.lit(0.0)))
    acc = confusion.agg(F.try_divide(correct, F.sum("n")).alias("acc"), F.sum("n").alias("total"))
    accuracy = acc.select(F.lit("accuracy").alias("label"), F.coalesce("acc", F.lit(0.0)).alias("p"),
                          F.coalesce("acc", F.lit(0.0)).alias("r"), "total", F.coalesce("acc", F.lit(0.0)).alias("f"))
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("p").alias("p"), F.avg("r").alias("r"),
                    F.sum("support").alias("total"), F.avg("f").alias("f"))
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        F.try_divide(F.sum(F.col("p") * F.col("support")), F.sum("support")).alias("p"),
        F.try_divide(F.sum(F.col("r") * F.col("support")), F.sum("support")).alias("r"),
        F.sum("support").alias("total"),
        F.try_divide(F.sum(F.col("f") * F.col("support")), F.sum("support")).alias("f"))
    per = per.select("label", "p", "r", F.col("support").alias("total"), "f")
    rows = per.unionByName(accuracy.select("label", "p", "r", "total", "f")) \
        .unionByName(macro.select("label", "p", "r", "total", "f")) \
        .unionByName(weighted.select("label", "p", "r", "total", "f"))
    return rows.select("label", F.col("p").alias("precision"), F.col("r").alias("recall"), F.col("f").alias("f1"),
                       F.col("total").cast("bigint").alias("support"))
