"""Clusters of users with similar taste.

A user's taste vector holds, for each genre word, the user's shrunken mean
residual after the global mean and film effect on films carrying that word:
``sum(rating - mu - b_item) / (n + shrinkage)``.  Genre strings are split
into words here (trimmed, lower-cased) because taste is shared across
combinations; the additive model itself keeps each genre string whole.
Vectors are clustered with Spark ML's distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.model import EffectStatistics


def taste_scores(rows: DataFrame, stats: EffectStatistics, shrinkage: float = 5.0) -> DataFrame:
    """``user_id, word, score, n`` from rated rows (user_id, item_id, genres, rating)."""
    items = stats.items.select("item_id", F.col("effect").alias("_b_item"))
    resid = rows.join(items, "item_id", "left").select(
        "user_id", "genres",
        (F.col("rating") - F.lit(stats.mu) - F.coalesce("_b_item", F.lit(0.0))).alias("r"))
    words = resid.select("user_id", "r", F.explode(F.split("genres", r"\|")).alias("w")) \
        .select("user_id", "r", F.lower(F.trim("w")).alias("word")) \
        .where((F.col("word") != "") & (F.col("word") != "(none)"))
    return words.groupBy("user_id", "word").agg(
        (F.sum("r") / (F.count(F.lit(1)) + F.lit(float(shrinkage)))).alias("score"),
        F.count(F.lit(1)).alias("n"))


def cluster_users(rows: DataFrame, stats: EffectStatistics, k: int = 8, seed: int = 1) -> DataFrame:
    """``user_id, cluster, n_ratings, top_word`` for every user in ``rows``."""
    scores = taste_scores(rows, stats).checkpoint()
    vocab = [r[0] for r in scores.select("word").distinct().orderBy("word").collect()]
    wide = scores.groupBy("user_id").pivot("word", vocab).agg(F.first("score")).fillna(0.0)
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = (scores.groupBy("user_id").agg(F.max(F.struct("score", "word")).alias("t"))
           .select("user_id", F.col("t.word").alias("top_word")))
    names = [f"w{i}" for i in range(len(vocab))]
    renamed = wide.select("user_id", *[F.col(f"`{w}`").alias(n) for w, n in zip(vocab, names)])
    features = VectorAssembler(inputCols=names, outputCol="features").transform(renamed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clusters = model.transform(features).select("user_id", F.col("cluster").cast("int"))
    return (counts.join(clusters, "user_id", "left").join(top, "user_id", "left")
            .select("user_id", F.coalesce("cluster", F.lit(-1)).alias("cluster"), "n_ratings", "top_word"))
