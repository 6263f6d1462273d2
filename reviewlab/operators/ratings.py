"""Rating prediction: mean and bias baselines, backoff rules, factor models and batch scoring.

Models are small classes whose fitted state is a set of parameter DataFrames, so they can be
saved as tables, reloaded and joined to any number of query pairs. Iterative fits cut lineage
with reliable checkpoints after every sweep.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.columns import clamp, dot
from reviewlab.session import cut_lineage, path_exists, publish_text

USER, ITEM, RATING = "reviewerID", "itemID", "rating"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


HEAVY_ROWS = 100_000


class _Kept:
    """Training rows kept partitioned by ``key``, so that joins with parameters per key never shuffle them.

    A key with more than HEAVY_ROWS rows is dealt over several parts by its rows' other id, and its
    parameters are sent to each part. ``within`` names columns that belong to every key.
    """

    def __init__(self, rows: DataFrame, key: str, within: tuple[str, ...] = ()):
        self.on, self.other = [*within, key], ITEM if key == USER else USER
        parts = F.ceil(F.count(F.lit(1)) / HEAVY_ROWS).cast("int").alias("_parts")
        self.heavy = rows.groupBy(*self.on).agg(parts).filter("_parts > 1").persist(StorageLevel.MEMORY_AND_DISK)
        part = F.pmod(F.xxhash64(self.other), F.coalesce("_parts", F.lit(1)).cast("long")).cast("int")
        dealt = rows.join(self.heavy, self.on, "left").withColumn("_part", part).drop("_parts")
        self.rows = dealt.repartition(_partitions(rows), *self.on, "_part").persist(StorageLevel.MEMORY_AND_DISK)

    def join(self, parameters: DataFrame) -> DataFrame:
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
        sent = parameters.join(self.heavy, self.on, "left").withColumn("_part", parts).drop("_parts")
        return self.rows.join(sent, [*self.on, "_part"]).drop("_part")

    def release(self) -> None:
        self.rows.unpersist()
        self.heavy.unpersist()


# ---------------------------------------------------------------- mean models

@dataclass
class ItemMeanModel:
    """Predicts the item's mean training rating, else the global mean."""
    item_means: DataFrame
    global_mean: float

    @classmethod
    def fit(cls, train: DataFrame) -> "ItemMeanModel":
        means = train.groupBy(ITEM).agg(F.avg(RATING).alias("_item_mean"))
        g = train.agg(F.avg(RATING)).first()[0]
        return cls(means, float(g) if g is not None else None)

    def transform(self, pairs: DataFrame, name: str = "prediction") -> DataFrame:
        out = pairs.join(self.item_means, ITEM, "left")
        return out.withColumn(name, F.coalesce(F.col("_item_mean"), F.lit(self.global_mean))).drop("_item_mean")


def backoff_predictions(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Mean training rating of the same pair, else of the user, else of the item, else the
    global mean; ``source`` names the level used."""
    pair_mean = train.groupBy(USER, ITEM).agg(F.avg(RATING).alias("_p"))
    user_mean = train.groupBy(USER).agg(F.avg(RATING).alias("_u"))
    item_mean = train.groupBy(ITEM).agg(F.avg(RATING).alias("_i"))
    g = train.agg(F.avg(RATING)).first()[0]
    out = pairs.join(pair_mean, [USER, ITEM], "left").join(user_mean, USER, "left").join(item_mean, ITEM, "left")
    return out.withColumns({
        "prediction": F.coalesce("_p", "_u", "_i", F.lit(g)),
        "source": F.when(F.col("_p").isNotNull(), "pair").when(F.col("_u").isNotNull(), "user")
        .when(F.col("_i").isNotNull(), "item").otherwise("global"),
    }).drop("_p", "_u", "_i")


def cold_user_override(scored: DataFrame, train: DataFrame, score: str = "score",
                       max_user: int = 2, min_item: int = 5) -> DataFrame:
    """The item's mean rating replaces the model score for users with at most ``max_user``
    training rows (0 if unseen) on items with more than ``min_item``; keyed per row."""
    users = train.groupBy(USER).agg(F.count(F.lit(1)).alias("_nu"))
    items = train.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_ni"), F.avg(RATING).alias("_im"))
    out = scored.join(users, USER, "left").join(items, ITEM, "left")
    hit = (F.coalesce("_nu", F.lit(0)) <= max_user) & (F.coalesce("_ni", F.lit(0)) > min_item)
    return out.withColumns({
        "prediction": F.when(hit, F.col("_im")).otherwise(F.col(score)),
        "overridden": hit,
    }).drop("_nu", "_ni", "_im")


# ---------------------------------------------------------------- bias models

@dataclass
class BiasModel:
    """Global offset plus user and item biases; an unseen side adds 0.

    ``params`` is the long table (field, id, value) with field 'global', 'user' or 'item'.
    """
    params: DataFrame

    def parts(self):
        p = self.params
        g = p.filter(F.col("field") == "global").select("value").first()
        users = p.filter(F.col("field") == "user").select(F.col("id").alias(USER), F.col("value").alias("_bu"))
        items = p.filter(F.col("field") == "item").select(F.col("id").alias(ITEM), F.col("value").alias("_bi"))
        return (0.0 if g is None else float(g[0])), users, items

    def transform(self, pairs: DataFrame, name: str = "prediction", lo: float | None = 1.0, hi: float | None = 5.0) -> DataFrame:
        g, users, items = self.parts()
        out = pairs.join(users, USER, "left").join(items, ITEM, "left")
        raw = F.lit(g) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))
        pred = raw if lo is None else clamp(raw, lo, hi)
        return out.withColumn(name, pred).drop("_bu", "_bi")


def _params_table(spark: SparkSession, g: float, users: DataFrame, items: DataFrame) -> DataFrame:
    glob = spark.createDataFrame([("global", None, float(g))], "field string, id string, value double")
    return glob.unionByName(
        users.select(F.lit("user").alias("field"), F.col(USER).alias("id"), F.col("_bu").alias("value"))
    ).unionByName(
        items.select(F.lit("item").alias("field"), F.col(ITEM).alias("id"), F.col("_bi").alias("value"))
    )


def fit_bias_model(train: DataFrame, sweeps: int = 10) -> BiasModel:
    """Unregularized biases by alternating means, starting from zero. Each sweep sets
    a = mean(r - bu - bi), then every bu = mean over the user of (r - a - bi), then every
    bi = mean over the item of (r - a - bu).

    a needs no pass over the rows: it is mean(r) minus the count-weighted means of the
    current biases, computed on the per-user and per-item tables.
    """
    spark = train.sparkSession
    rows = train.select(USER, ITEM, RATING)
    by_user, by_item = _Kept(rows, USER), _Kept(rows, ITEM)
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(RATING).alias("m")).first()
    n, mean_r = int(total["n"]), float(total["m"])
    users = cut_lineage(rows.groupBy(USER).agg(F.count(F.lit(1)).alias("_nu")).withColumn("_bu", F.lit(0.0)))
    items = cut_lineage(rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_ni")).withColumn("_bi", F.lit(0.0)))
    a = 0.0
    for _ in range(sweeps):
        su = users.agg(F.sum(F.col("_nu") * F.col("_bu"))).first()[0] or 0.0
        si = items.agg(F.sum(F.col("_ni") * F.col("_bi"))).first()[0] or 0.0
        a = mean_r - (su + si) / n
        users = cut_lineage(
            by_item.join(items.select(ITEM, "_bi")).groupBy(USER)
            .agg(F.count(F.lit(1)).alias("_nu"), (F.avg(F.col(RATING) - F.col("_bi")) - F.lit(a)).alias("_bu"))
        )
        items = cut_lineage(
            by_user.join(users.select(USER, "_bu")).groupBy(ITEM)
            .agg(F.count(F.lit(1)).alias("_ni"), (F.avg(F.col(RATING) - F.col("_bu")) - F.lit(a)).alias("_bi"))
        )
    by_user.release()
    by_item.release()
    return BiasModel(_params_table(spark, a, users, items))


def baseline_epoch(by_user: _Kept, by_item: _Kept, mu: float, users: DataFrame,
                   reg_user: float, reg_item: float) -> tuple[DataFrame, DataFrame]:
    """One sweep of the shrunken baseline: bi = sum(r - mu - bu) / (reg_item + ni), then
    bu = sum(r - mu - bi) / (reg_user + nu). ``users`` holds the current bu."""
    items = by_user.join(users).groupBy(ITEM).agg(
        (F.sum(F.col(RATING) - F.lit(mu) - F.col("_bu")) / (F.lit(float(reg_item)) + F.count(F.lit(1)))).alias("_bi")
    )
    items = cut_lineage(items)
    users = by_item.join(items).groupBy(USER).agg(
        (F.sum(F.col(RATING) - F.lit(mu) - F.col("_bi")) / (F.lit(float(reg_user)) + F.count(F.lit(1)))).alias("_bu")
    )
    users = cut_lineage(users)
    return users, items


def fit_regularized_baseline(train: DataFrame, epochs: int = 3, reg_user: float = 15, reg_item: float = 10) -> BiasModel:
    """Shrunken user and item biases around the global mean by alternating sweeps."""
    spark = train.sparkSession
    rows = train.select(USER, ITEM, RATING)
    mu = float(rows.agg(F.avg(RATING)).first()[0])
    by_user, by_item = _Kept(rows, USER), _Kept(rows, ITEM)
    users = rows.select(USER).distinct().withColumn("_bu", F.lit(0.0))
    items = None
    for _ in range(epochs):
        users, items = baseline_epoch(by_user, by_item, mu, users, reg_user, reg_item)
    by_user.release()
    by_item.release()
    return BiasModel(_params_table(spark, mu, users, items))


def fit_regularized_baseline_grid(train: DataFrame, grid: list[tuple[float, float]], epochs: int = 3):
    """Shrunken baselines for every (reg_user, reg_item) of ``grid`` in one set of sweeps.

    The grid index ``_g`` becomes part of the key: each training row is repeated once per
    grid point (the same work as fitting the points one after another, but in one pass per
    sweep), and the user and item tables are keyed by (``_g``, id). Returns (mu, users with
    ``_bu``, items with ``_bi``)."""
    rows = train.select(USER, ITEM, RATING)
    mu = float(rows.agg(F.avg(RATING)).first()[0])
    points = F.explode(F.array(*[
        F.struct(F.lit(g).alias("_g"), F.lit(float(u)).alias("_ru"), F.lit(float(i)).alias("_ri"))
        for g, (u, i) in enumerate(grid)]))
    repeated = rows.select(USER, ITEM, RATING, points.alias("_p")).select(USER, ITEM, RATING, "_p.*")
    by_user, by_item = _Kept(repeated, USER, ("_g",)), _Kept(repeated, ITEM, ("_g",))
    users = repeated.select("_g", USER).distinct().withColumn("_bu", F.lit(0.0))
    items = None
    for _ in range(epochs):
        items = cut_lineage(by_user.join(users).groupBy("_g", ITEM).agg(
            (F.sum(F.col(RATING) - F.lit(mu) - F.col("_bu")) / (F.max("_ri") + F.count(F.lit(1)))).alias("_bi")))
        users = cut_lineage(by_item.join(items).groupBy("_g", USER).agg(
            (F.sum(F.col(RATING) - F.lit(mu) - F.col("_bi")) / (F.max("_ru") + F.count(F.lit(1)))).alias("_bu")))
    by_user.release()
    by_item.release()
    return mu, users, items


def fit_regularized_baseline_resumable(
    train: DataFrame, checkpoint_dir: str, epochs: int = 20, reg_user: float = 15, reg_item: float = 10
) -> DataFrame:
    """The shrunken baseline with a durable checkpoint after every epoch.

    Epoch k writes its user and item tables under ``checkpoint_dir/epoch=k`` and then publishes
    a write-once marker ``epoch=k.done``; a restart continues from the highest published epoch,
    so no epoch is counted twice and a half-written epoch is simply redone in a new folder.
    Returns (field, id, value, epoch) after the last epoch.
    """
    spark = train.sparkSession
    rows = train.select(USER, ITEM, RATING)
    mu = float(rows.agg(F.avg(RATING)).first()[0])
    done = 0
    for k in range(epochs, 0, -1):
        if path_exists(spark, f"{checkpoint_dir}/epoch={k}.done"):
            done = k
            break
    if done:
        marker = spark.read.text(f"{checkpoint_dir}/epoch={done}.done").first()[0].strip()
        users = spark.read.parquet(f"{checkpoint_dir}/{marker}/users")
        items = spark.read.parquet(f"{checkpoint_dir}/{marker}/items")
    else:
        users = rows.select(USER).distinct().withColumn("_bu", F.lit(0.0))
        items = None
    if done < epochs:
        by_user, by_item = _Kept(rows, USER), _Kept(rows, ITEM)
        for k in range(done + 1, epochs + 1):
            users, items = baseline_epoch(by_user, by_item, mu, users, reg_user, reg_item)
            attempt = f"epoch={k}-{uuid.uuid4().hex}"
            users.write.parquet(f"{checkpoint_dir}/{attempt}/users")
            items.write.parquet(f"{checkpoint_dir}/{attempt}/items")
            publish_text(spark, f"{checkpoint_dir}/epoch={k}.done", attempt)
            users = spark.read.parquet(f"{checkpoint_dir}/{attempt}/users")
            items = spark.read.parquet(f"{checkpoint_dir}/{attempt}/items")
        by_user.release()
        by_item.release()
    return _params_table(spark, mu, users, items).withColumn("epoch", F.lit(epochs))


# ---------------------------------------------------------------- stored factor models

def snapshot_params(params: DataFrame, run_id: str, epoch: int) -> DataFrame:
    """One snapshot of a stored parameter table (field, entity, bias, factors)."""
    return params.filter((F.col("run_id") == run_id) & (F.col("epoch") == epoch)).select("field", "entity", "bias", "factors")


def score_pairs(pairs: DataFrame, params: DataFrame, name: str = "prediction",
                lo: float | None = 1.0, hi: float | None = 5.0) -> DataFrame:
    """g + bu + bi + pu . qi from a parameter table (field, entity, bias, factors); a missing
    user or item adds 0 for its bias and for the dot product; clamped to [lo, hi]."""
    g_row = params.filter(F.col("field") == "global").select("bias").first()
    g = 0.0 if g_row is None else float(g_row[0])
    users = params.filter(F.col("field") == "user").select(
        F.col("entity").alias(USER), F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    items = params.filter(F.col("field") == "item").select(
        F.col("entity").alias(ITEM), F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    out = pairs.join(users, USER, "left").join(items, ITEM, "left")
    raw = (F.lit(g) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))
           + F.when(F.col("_pu").isNotNull() & F.col("_qi").isNotNull(), dot("_pu", "_qi")).otherwise(F.lit(0.0)))
    pred = raw if lo is None else clamp(raw, lo, hi)
    return out.withColumn(name, pred).drop("_bu", "_pu", "_bi", "_qi")


def average_checkpoints(params: DataFrame, run_id: str, after: int) -> DataFrame:
    """Stochastic weight averaging: mean bias and element-wise mean factors of every
    (field, entity) over the snapshots of ``run_id`` with epoch >= ``after``."""
    late = params.filter((F.col("run_id") == run_id) & (F.col("epoch") >= after))
    keys = ["field", "entity"]
    biases = late.groupBy(*keys).agg(F.avg("bias").alias("bias"), F.count(F.lit(1)).alias("n_snapshots"))
    cells = late.select(*keys, F.posexplode("factors").alias("_pos", "_v")).groupBy(*keys, "_pos").agg(F.avg("_v").alias("_m"))
    vectors = cells.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "_m"))).alias("_cells")).select(
        *keys, F.transform("_cells", lambda c: c["_m"]).alias("factors"))
    b, v = biases.alias("b"), vectors.alias("v")
    same = (F.col("b.field") == F.col("v.field")) & F.col("b.entity").eqNullSafe(F.col("v.entity"))
    return b.join(v, same, "left").select("b.field", "b.entity", "b.bias", "v.factors", "b.n_snapshots")


# ---------------------------------------------------------------- factor models

def factor_names(prefix: str, rank: int) -> list[str]:
    return [f"{prefix}{k}" for k in range(rank)]


def factor_array(prefix: str, rank: int):
    return F.array(*[F.col(c) for c in factor_names(prefix, rank)])


def seeded_factors(df: DataFrame, key: str, prefix: str, rank: int, scale: float, seed: int) -> DataFrame:
    """Small reproducible starting factors from a hash of (seed, key, k) in [-scale, scale]."""
    cols = {
        name: (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit(k)), F.lit(20001)).cast("double") / 10000.0 - 1.0) * scale
        for k, name in enumerate(factor_names(prefix, rank))
    }
    return df.withColumns(cols)


def fit_biased_mf(train: DataFrame, rank: int = 16, reg: float = 0.8, epochs: int = 25, seed: int = 1,
                  baseline_epochs: int = 3) -> DataFrame:
    """a + bu + bi + pu . qi in two stages: the shrunken baseline for the biases, then MLlib ALS
    on the residuals for the factors. Returns the parameter table (field, id, bias, factors).

    ALS needs 32-bit ids, so users and items get dense codes first; the codes are joined back
    to the string ids for the output table."""
    from pyspark.ml.recommendation import ALS
    from reviewlab.operators.features import codes_for, factorize

    spark = train.sparkSession
    base = fit_regularized_baseline(train, baseline_epochs)
    mu, users, items = base.parts()
    codes = factorize(train)
    resid = train.join(users, USER, "left").join(items, ITEM, "left").select(
        USER, ITEM, (F.col(RATING) - F.lit(mu) - F.coalesce("_bu", F.lit(0.0)) - F.coalesce("_bi", F.lit(0.0))).alias("_res"))
    resid = resid.join(codes_for(codes, USER, "_u"), USER).join(codes_for(codes, ITEM, "_i"), ITEM)
    als = ALS(rank=rank, maxIter=epochs, regParam=reg, userCol="_u", itemCol="_i", ratingCol="_res",
              nonnegative=False, implicitPrefs=False, seed=seed, coldStartStrategy="nan")
    model = als.fit(resid.select(F.col("_u").cast("int"), F.col("_i").cast("int"), "_res"))
    u_tab = codes_for(codes, USER, "_code").join(model.userFactors, F.col("_code") == F.col("id")).select(
        F.col(USER).alias("id"), F.col("features").alias("factors"))
    i_tab = codes_for(codes, ITEM, "_code").join(model.itemFactors, F.col("_code") == F.col("id")).select(
        F.col(ITEM).alias("id"), F.col("features").alias("factors"))
    glob = spark.createDataFrame([("global", None, float(mu))], "field string, id string, bias double").withColumn(
        "factors", F.lit(None).cast("array<float>"))
    u_all = users.select(F.col(USER).alias("id"), F.col("_bu").alias("bias")).join(u_tab, "id", "left")
    i_all = items.select(F.col(ITEM).alias("id"), F.col("_bi").alias("bias")).join(i_tab, "id", "left")
    return glob.unionByName(u_all.select(F.lit("user").alias("field"), "id", "bias", "factors")).unionByName(
        i_all.select(F.lit("item").alias("field"), "id", "bias", "factors"))


def score_with_table(pairs: DataFrame, table: DataFrame, lo: float | None = 1.0, hi: float | None = 5.0) -> DataFrame:
    """``score_pairs`` over a (field, id, bias, factors) table."""
    return score_pairs(pairs, table.withColumnRenamed("id", "entity"), lo=lo, hi=hi)


def clip_predictions(df: DataFrame, score: str = "score", lo: float = 1.0, hi: float = 5.0, name: str = "clipped") -> DataFrame:
    """Clamp scores into [lo, hi]; a NULL score stays NULL."""
    return df.withColumn(name, clamp(score, lo, hi))
