"""Learned models over the friendship graph, with Spark ML.

Features are aggregates over a user's neighbourhood, built with joins and
partial aggregates; training and scoring run distributed in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import neighbors, pair_listing, shared_members
from amity.session import written

FIRST_LABEL_YEAR = 1900
#: Pairs of each kind that the link model is fitted on, at most.
FIT_PAIRS = 100_000


def _year_features(rel: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Statistics of the known birth years over ``rel`` = (user_id, other) rows."""
    known = labels.select(F.col("user_id").alias("other"), "birth_year")
    return (rel.join(known, "other").groupBy("user_id").agg(
        F.avg("birth_year").alias(f"{prefix}_mean"),
        F.percentile_approx("birth_year", 0.5, 1000).cast("double").alias(f"{prefix}_median"),
        F.stddev_pop("birth_year").alias(f"{prefix}_std"),
        F.count(F.lit(1)).cast("double").alias(f"{prefix}_n")))


def birth_year_imputation(users: DataFrame, darcs: DataFrame, edges: DataFrame, ages: DataFrame,
                          as_of_year: int = 2019, seed: int = 11) -> DataFrame:
    """Predict birth years from the years of a user's friends, and fill in the unknown ones.

    Labels are birth years within [1900, as_of_year]. Users whose id ends in 3
    are held out: their labels feed neither training nor any feature. Features
    are the mean, median, spread and count of training labels over mutual
    friends, over listed friends and over users listing the user; a gradient
    boosted tree model learns from the other labelled users. Returns one row
    per target (unlabelled list owners and held-out list owners).
    """
    labelled = ages.where(F.col("birth_year").between(FIRST_LABEL_YEAR, as_of_year)).select(
        "user_id", F.col("birth_year").cast("double").alias("birth_year"))
    is_holdout = (F.col("user_id") % 10) == 3
    train_labels = labelled.where(~is_holdout)
    mutual_rel = neighbors(edges).select("user_id", F.col("neighbor_id").alias("other"))
    listed_rel = darcs.where(F.col("user_id") != F.col("friend_id")).select(
        "user_id", F.col("friend_id").alias("other"))
    listing_rel = listed_rel.select(F.col("other").alias("user_id"), F.col("user_id").alias("other"))
    feats = users.select("user_id")
    for rel, prefix in ((mutual_rel, "mf"), (listed_rel, "lf"), (listing_rel, "lb")):
        feats = feats.join(_year_features(rel, train_labels, prefix), "user_id", "left")
    median = train_labels.agg(F.percentile_approx("birth_year", 0.5, 10000)).first()[0]
    median = float(median) if median is not None else float(as_of_year - 40)
    cols = [c for c in feats.columns if c != "user_id"]
    fill = {c: (0.0 if c.endswith("_n") or c.endswith("_std") else median) for c in cols}
    # Written once: fitting reads them several times, and so does the prediction.
    feats = written(feats.fillna(fill), "year-features")
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model_input = feats.join(train_labels, "user_id")
    gbt = GBTRegressor(featuresCol="features", labelCol="birth_year", maxIter=40, maxDepth=4,
                       stepSize=0.1, seed=seed, lossType="absolute")
    model = Pipeline(stages=[assembler, gbt]).fit(model_input)
    unlabelled = users.join(labelled, "user_id", "left_anti").select("user_id", F.lit(False).alias("holdout"))
    held = users.join(labelled.where(is_holdout), "user_id", "left_semi").select(
        "user_id", F.lit(True).alias("holdout"))
    targets = unlabelled.unionByName(held).join(feats, "user_id")
    return model.transform(targets).select(
        "user_id", "holdout", F.col("prediction").cast("double").alias("predicted_birth_year"))


def pair_features(pairs: DataFrame, edges: DataFrame, degrees: DataFrame, profiles: DataFrame,
                  ages: DataFrame) -> DataFrame:
    """``pairs`` (user_a, user_b, mutual) with what the rest of the graph says about them.

    Adds common_friends, jaccard, deg_a, deg_b, age_gap and same_city. The
    friendship of the pair itself is left out of both degrees, so the features
    do not give away whether the pair is mutual.
    """
    rel = neighbors(edges).select("user_id", F.col("neighbor_id").alias("friend_id"))
    common = (shared_members(pairs.select("user_a", "user_b"), rel, degrees.select("user_id", F.col("degree").alias("n")))
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("common_friends")))
    facts = written(profiles.select("user_id", "city").join(ages.select("user_id", "age"), "user_id")
                    .join(degrees, "user_id", "full"), "user-facts")
    of = lambda end: facts.select(*[F.col(c).alias(f"{c}_{end}") for c in ("city", "age", "degree")],
                                  F.col("user_id").alias(f"user_{end}"))
    rows = (pairs.join(common, ["user_a", "user_b"], "left")
            .join(of("a"), "user_a", "left").join(of("b"), "user_b", "left"))
    shared = F.coalesce("common_friends", F.lit(0)).cast("double")
    deg = {end: F.coalesce(f"degree_{end}", F.lit(0)).cast("double") - F.col("mutual").cast("double") for end in "ab"}
    return rows.select(
        *pairs.columns, shared.alias("common_friends"), deg["a"].alias("deg_a"), deg["b"].alias("deg_b"),
        (shared / F.greatest(deg["a"] + deg["b"] - shared, F.lit(1.0))).alias("jaccard"),
        F.coalesce(F.abs(F.col("age_a") - F.col("age_b")), F.lit(100)).cast("double").alias("age_gap"),
        F.coalesce((F.col("city_a") == F.col("city_b")).cast("double"), F.lit(0.0)).alias("same_city"))


def friendship_link_prediction(edges: DataFrame, darcs: DataFrame, degrees: DataFrame, profiles: DataFrame,
                               ages: DataFrame, fit_pairs: int = FIT_PAIRS) -> DataFrame:
    """Score every friendship that only one side lists by how likely it is to become mutual.

    A logistic model tells mutual friendships from one-sided ones by the
    features of :func:`pair_features`. It is fitted on at most ``fit_pairs``
    pairs of each kind, chosen by a hash; every one-sided pair is scored.
    Returns user_a, user_b, listed_by, common_friends, jaccard and score. All
    scores are 0.5 if one of the two kinds is missing.
    """
    one_sided = written(pair_listing(darcs).where("sides = 1").select(
        "user_a", "user_b", "listed_by", F.lit(False).alias("mutual")), "one-sided-pairs")
    chosen = lambda df: df.orderBy(F.xxhash64("user_a", "user_b"), "user_a", "user_b").limit(fit_pairs)
    mutual = chosen(edges.select("user_a", "user_b", F.lit(None).cast("bigint").alias("listed_by"), F.lit(True).alias("mutual")))
    rows = written(pair_features(written(one_sided.unionByName(mutual), "scored-pairs"), edges, degrees, profiles, ages),
                   "pair-features")
    scored = rows.where("not mutual")
    kept = ["user_a", "user_b", "listed_by", F.col("common_friends").cast("bigint").alias("common_friends"), "jaccard"]
    train = chosen(scored).unionByName(rows.where("mutual")).withColumn("label", F.col("mutual").cast("double"))
    if train.select("mutual").distinct().count() < 2:
        return scored.select(*kept, F.lit(0.5).alias("score"))
    assembler = VectorAssembler(inputCols=["common_friends", "deg_a", "deg_b", "jaccard", "age_gap", "same_city"],
                                outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    return model.transform(scored).select(*kept, vector_to_array("probability")[1].alias("score"))
