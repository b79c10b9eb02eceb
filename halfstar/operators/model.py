"""The additive rating model.

    prediction = mu + b_item + b_user + b_ug

fitted once, in that order, each effect on the residual left by the ones
before it (so the result differs from a joint least-squares fit):

* ``mu``      the mean training rating;
* ``b_item``  the mean residual of a film, never shrunk;
* ``b_user``  sum of a user's residuals / (n + lam_user);
* ``b_ug``    sum of a user-genre cell's residuals / (n + lam_ug), where the
              cell is ``(user_id, genres)`` with the whole genre string, a null
              genre string being a cell of its own.

An effect whose key was never fitted adds 0, and predictions are not clipped.

Fitting goes through *sufficient statistics*: the film table and one cell
table of ``(user_id, genres, n, s)`` with ``s`` the sum of ``rating - mu -
b_item``.  A user's statistics are the sums over its cells, and

    b_user = sum(s) / (sum(n) + lam_user)
    b_ug   = (s - n * b_user) / (n + lam_ug)

so models for every shrinkage value come from one pass over the training
rows, and a shrinkage sweep needs no refit.  The cell table is pre-aggregated
from the rows before any user-level work, so a user with a third of all rows
is a few hundred cell rows by then.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse
from halfstar.session import literal_rows, lookup, new_table, stored

EFFECT_COLUMNS = ["b_item", "b_user", "b_ug"]


@dataclass
class EffectStatistics:
    """Sufficient statistics of the additive model on a set of training rows."""

    mu: float
    n: int
    items: DataFrame   # item_id, n, effect
    cells: DataFrame   # user_id, genres, n, s
    users: DataFrame   # user_id, n, s

    def save(self, folder: str) -> None:
        """Write the statistics (mean, film, cell tables) as one complete attempt."""
        from halfstar.session import attempt_id, mark_complete
        spark = self.items.sparkSession
        base = f"{folder}/stats-{attempt_id()}"
        literal_rows(spark, [(self.mu, self.n)], "mu double, n long").coalesce(1) \
            .write.mode("errorifexists").parquet(base + "/head")
        new_table(self.items).parquet(base + "/items")
        new_table(self.cells).parquet(base + "/cells")
        # Summed from the written cells, and read back by load: a join with a table
        # on disk lets Spark split a hot user's rows, one with an aggregate doesn't.
        cells = spark.read.schema("user_id long, genres string, n long, s double").parquet(base + "/cells")
        new_table(cells.groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))).parquet(base + "/users")
        mark_complete(spark, folder, "effect statistics", base)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffectStatistics":
        from halfstar.session import completed_path
        base = completed_path(spark, folder)
        if base is None:
            raise FileNotFoundError(f"no complete statistics at {folder}")
        head = spark.read.schema("mu double, n long").parquet(base + "/head").first()
        items = spark.read.schema("item_id long, n long, effect double").parquet(base + "/items")
        cells = spark.read.schema("user_id long, genres string, n long, s double").parquet(base + "/cells")
        users = spark.read.schema("user_id long, n long, s double").parquet(base + "/users")
        return cls(head["mu"], head["n"], items, cells, users)

    def model(self, lam_user: float = 0.0, lam_ug: float = 0.0) -> "AdditiveModel":
        users = self.users.select(
            "user_id", "n", (F.col("s") / (F.col("n") + F.lit(float(lam_user)))).alias("effect"))
        b_user = lookup(users.select("user_id", F.col("effect").alias("_b_user")))
        cells = (self.cells.join(b_user, "user_id", "left")
                 .select("user_id", "genres", "n",
                         ((F.col("s") - F.col("n") * F.col("_b_user"))
                          / (F.col("n") + F.lit(float(lam_ug)))).alias("effect")))
        return AdditiveModel(self.mu, self.n, self.items, users, cells,
                             lam_user=float(lam_user), lam_ug=float(lam_ug))

    def score(self, rows: DataFrame, lam_user: float, lam_ug: float) -> DataFrame:
        """``rows`` scored by the model with these shrinkage values, as
        ``AdditiveModel.transform`` would, but straight from the statistics:
        three joins and the effects as expressions, no effect tables built."""
        att = self.attach(rows)
        b_user = user_effect_expr(lam_user)
        b_ug = cell_effect_expr(lam_user, lam_ug)
        pred = F.lit(self.mu) + F.col("b_item") + b_user + b_ug
        cols = [*rows.columns, F.lit(self.mu).alias("mu"), "b_item", b_user.alias("b_user"),
                b_ug.alias("b_ug"), pred.alias("prediction")]
        if "rating" in rows.columns:
            cols.append((F.col("rating") - pred).alias("residual"))
        return att.select(*cols)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the statistics each row's keys map to.

        Columns added: ``b_item`` (0 for an unseen film), ``user_n``, ``user_s``,
        ``cell_n``, ``cell_s`` (0 for an unseen user or cell).  Any model built
        from these statistics is then an expression over the row.
        """
        cells = self.cells.select(F.col("user_id").alias("_c_user"), F.col("genres").alias("_c_genres"),
                                  F.col("n").alias("_cell_n"), F.col("s").alias("_cell_s"))
        out = rows.join(cells, (F.col("user_id") == F.col("_c_user")) & F.col("genres").eqNullSafe(F.col("_c_genres")), "left")
        return (self.attach_main(out)
                .withColumn("cell_n", F.coalesce("_cell_n", F.lit(0)))
                .withColumn("cell_s", F.coalesce("_cell_s", F.lit(0.0)))
                .drop("_c_user", "_c_genres", "_cell_n", "_cell_s"))

    def attach_main(self, rows: DataFrame) -> DataFrame:
        """Add ``b_item``, ``user_n`` and ``user_s`` alone, as ``attach`` does: without
        the cells, rows stay where they are unless films or users are very many."""
        items = lookup(self.items.select("item_id", F.col("effect").alias("_b_item")))
        users = lookup(self.users.select("user_id", F.col("n").alias("_user_n"), F.col("s").alias("_user_s")))
        return (rows.join(items, "item_id", "left").join(users, "user_id", "left")
                .withColumn("b_item", F.coalesce("_b_item", F.lit(0.0)))
                .withColumn("user_n", F.coalesce("_user_n", F.lit(0)))
                .withColumn("user_s", F.coalesce("_user_s", F.lit(0.0)))
                .drop("_b_item", "_user_n", "_user_s"))


def user_effect_expr(lam_user: float) -> Column:
    """``b_user`` of an attached row; 0 for a user without training rows."""
    n, s = F.col("user_n"), F.col("user_s")
    return F.when(n > 0, s / (n + F.lit(float(lam_user)))).otherwise(F.lit(0.0))


def cell_effect_expr(lam_user: float, lam_ug: float) -> Column:
    """``b_ug`` of an attached row; 0 for a cell without training rows."""
    n, s = F.col("cell_n"), F.col("cell_s")
    return F.when(n > 0, (s - n * user_effect_expr(lam_user)) / (n + F.lit(float(lam_ug)))) \
        .otherwise(F.lit(0.0))


def fit_statistics(train: DataFrame, *, checkpoint: bool = True) -> EffectStatistics:
    """Sufficient statistics of the model on ``train`` (user_id, item_id, genres, rating).

    Rejects training rows with a null rating: a mean that silently skipped
    them would fit other numbers than the ones reported.
    """
    head = train.agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"),
                     F.avg("rating").alias("mu")).first()
    if head["n"] != head["n_rated"]:
        raise ValueError("training rows must all have a rating")
    if head["n"] == 0:
        raise ValueError("no training rows")
    mu = float(head["mu"])
    items = (train.groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("rating") - F.lit(mu)).alias("effect")))
    items = stored(items, "item_statistics")
    cells = (train.join(lookup(items.select("item_id", F.col("effect").alias("_b_item"))), "item_id", "left")
             .groupBy("user_id", "genres")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.col("rating") - F.lit(mu) - F.col("_b_item")).alias("s")))
    if checkpoint:
        cells = stored(cells, "cell_statistics")
    users = cells.groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    if checkpoint:
        users = stored(users, "user_statistics")
    return EffectStatistics(mu, int(head["n"]), items, cells, users)


@dataclass
class AdditiveModel:
    """A fitted model: the mean and three effect tables ``(keys..., n, effect)``."""

    mu: float
    n: int
    items: DataFrame   # item_id, n, effect
    users: DataFrame   # user_id, n, effect
    cells: DataFrame   # user_id, genres, n, effect
    lam_user: float = 0.0
    lam_ug: float = 0.0

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score ``rows``: add ``mu``, ``b_item``, ``b_user``, ``b_ug``,
        ``prediction`` and, when a ``rating`` column exists, ``residual``.

        Three left joins, one per effect; the cell join is null-safe on
        ``genres``.  Film and user effects are broadcast unless there are very
        many, so the rows are shuffled for the cell join alone; the cell table is
        never forced to broadcast, as it can approach the size of the rows.
        """
        items = lookup(self.items.select("item_id", F.col("effect").alias("_b_item")))
        users = lookup(self.users.select("user_id", F.col("effect").alias("_b_user")))
        cells = self.cells.select(F.col("user_id").alias("_c_user"), F.col("genres").alias("_c_genres"),
                                  F.col("effect").alias("_b_ug"))
        out = (rows.join(cells, (F.col("user_id") == F.col("_c_user"))
                         & F.col("genres").eqNullSafe(F.col("_c_genres")), "left")
               .join(items, "item_id", "left")
               .join(users, "user_id", "left"))
        b_item = F.coalesce("_b_item", F.lit(0.0))
        b_user = F.coalesce("_b_user", F.lit(0.0))
        b_ug = F.coalesce("_b_ug", F.lit(0.0))
        pred = F.lit(self.mu) + b_item + b_user + b_ug
        keep = [c for c in rows.columns]
        cols = [*keep, F.lit(self.mu).alias("mu"), b_item.alias("b_item"), b_user.alias("b_user"),
                b_ug.alias("b_ug"), pred.alias("prediction")]
        if "rating" in rows.columns:
            cols.append((F.col("rating") - pred).alias("residual"))
        return out.select(*cols)

    def entries(self) -> DataFrame:
        """All model entries as one table:
        ``effect, item_id, user_id, genres, value, n``."""
        spark = self.items.sparkSession
        mean = literal_rows(
            spark, [("mean", None, None, None, self.mu, self.n)],
            "effect string, item_id long, user_id long, genres string, value double, n long")
        items = self.items.select(F.lit("item").alias("effect"), "item_id",
                                  F.lit(None).cast("long").alias("user_id"),
                                  F.lit(None).cast("string").alias("genres"),
                                  F.col("effect").alias("value"), F.col("n").cast("long"))
        users = self.users.select(F.lit("user").alias("effect"),
                                  F.lit(None).cast("long").alias("item_id"), "user_id",
                                  F.lit(None).cast("string").alias("genres"),
                                  F.col("effect").alias("value"), F.col("n").cast("long"))
        cells = self.cells.select(F.lit("user_genre").alias("effect"),
                                  F.lit(None).cast("long").alias("item_id"), "user_id", "genres",
                                  F.col("effect").alias("value"), F.col("n").cast("long"))
        return mean.unionByName(items).unionByName(users).unionByName(cells)

    def save(self, folder: str, *, fitted_on: str = "") -> None:
        """Write the model as tables ``mean``/``params``, ``item``, ``user`` and
        ``user_genre`` (with the shrinkage values and the training set) into a
        new attempt folder under ``folder``, then a marker naming it, so a
        reader never sees half a model and nothing is overwritten."""
        from halfstar.session import attempt_id, mark_complete
        spark = self.items.sparkSession
        base = f"{folder}/model-{attempt_id()}"
        literal_rows(
            spark, [(self.mu, self.n, self.lam_user, self.lam_ug, fitted_on)],
            "mu double, n long, lam_user double, lam_ug double, fitted_on string",
        ).coalesce(1).write.mode("errorifexists").parquet(base + "/params")
        new_table(self.items).parquet(base + "/item")
        new_table(self.users).parquet(base + "/user")
        new_table(self.cells).parquet(base + "/user_genre")
        mark_complete(spark, folder, "additive model", base)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AdditiveModel":
        """Read a model written by ``save``; nothing is refitted."""
        from halfstar.session import completed_path
        base = completed_path(spark, folder)
        if base is None:
            raise FileNotFoundError(f"no complete model at {folder}")
        p = spark.read.schema(
            "mu double, n long, lam_user double, lam_ug double, fitted_on string"
        ).parquet(base + "/params").first()
        items = spark.read.schema("item_id long, n long, effect double").parquet(base + "/item")
        users = spark.read.schema("user_id long, n long, effect double").parquet(base + "/user")
        cells = spark.read.schema("user_id long, genres string, n long, effect double") \
            .parquet(base + "/user_genre")
        return cls(p["mu"], p["n"], items, users, cells, p["lam_user"], p["lam_ug"])


def fit_statistics_from_counts(counts: DataFrame, *, checkpoint: bool = True) -> EffectStatistics:
    """Sufficient statistics from rows collapsed to
    ``(user_id, genres, item_id, n, rating_sum)``.

    Gives the same model as ``fit_statistics`` on the rows behind the counts;
    used where rows arrive over time and the collapsed table is the state.
    """
    head = counts.agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("s")).first()
    if not head["n"]:
        raise ValueError("no training rows")
    mu = float(head["s"]) / float(head["n"])
    items = (counts.groupBy("item_id")
             .agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("_s"))
             .select("item_id", "n", (F.col("_s") / F.col("n") - F.lit(mu)).alias("effect")))
    items = stored(items, "item_statistics")
    cells = (counts.join(lookup(items.select("item_id", F.col("effect").alias("_b_item"))), "item_id")
             .groupBy("user_id", "genres")
             .agg(F.sum("n").alias("n"),
                  F.sum(F.col("rating_sum") - F.col("n") * (F.lit(mu) + F.col("_b_item"))).alias("s")))
    if checkpoint:
        cells = stored(cells, "cell_statistics")
    users = cells.groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return EffectStatistics(mu, int(head["n"]), items, cells, users)
