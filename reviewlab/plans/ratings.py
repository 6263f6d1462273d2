"""Rating jobs: baselines, backoff rules, stored-model scoring, checkpoint averaging and tuning."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions.columns import clamp
from reviewlab.operators import ratings, splits
from reviewlab.operators.ranking import ecdf
from reviewlab.plans.common import INTERACTION_COLUMNS, LATEST_REVIEWS_SQL, RATING_PAIRS_SQL, latest_train_reviews, query_pairs
from reviewlab.session import new_output_dir, shared_dir, source_version
from reviewlab.sources.files import write_pair_predictions
from reviewlab.sources.tables import read_table, table_path

SNAPSHOT_RUN, SNAPSHOT_EPOCH = "mf16_swa", 800

LLO_SQL = f"""
SELECT *, CASE WHEN count(*) OVER (PARTITION BY reviewerID) >= 2 AND seq = max(seq) OVER (PARTITION BY reviewerID)
               THEN 'validation' ELSE 'train' END AS split
FROM ({LATEST_REVIEWS_SQL})
"""


def split_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.leave_last_out(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


def item_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out last reviews scored by the item's mean training rating, else the global mean."""
    split = split_last_out(spark, data_dir)
    model = ratings.ItemMeanModel.fit(split.filter(F.col("split") == "train"))
    return model.transform(split.filter(F.col("split") == "validation")).select("reviewHash", "rating", "prediction")


ITEM_MEAN_MODEL_SQL = f"""
WITH s AS ({LLO_SQL}), im AS (SELECT itemID, avg(rating) AS m FROM s WHERE split = 'train' GROUP BY itemID)
SELECT reviewHash, rating, coalesce(im.m, (SELECT avg(rating) FROM s WHERE split = 'train')) AS prediction
FROM s LEFT JOIN im USING (itemID) WHERE split = 'validation'
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-error sum, MSE and RMSE per split of the item-mean model fitted on the train part."""
    from reviewlab.operators.evaluate import regression_metrics as metrics
    split = split_last_out(spark, data_dir)
    model = ratings.ItemMeanModel.fit(split.filter(F.col("split") == "train"))
    return metrics(model.transform(split), by=["split"])


REGRESSION_METRICS_SQL = f"""
WITH s AS ({LLO_SQL}), im AS (SELECT itemID, avg(rating) AS m FROM s WHERE split = 'train' GROUP BY itemID),
     p AS (SELECT split, rating, coalesce(im.m, (SELECT avg(rating) FROM s WHERE split = 'train')) AS prediction
           FROM s LEFT JOIN im USING (itemID))
SELECT split, count(*) AS n, sum((prediction - rating) ^ 2) AS sse, avg((prediction - rating) ^ 2) AS mse,
       sqrt(avg((prediction - rating) ^ 2)) AS rmse
FROM p GROUP BY split
"""


def bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.fit_bias_model(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), sweeps=10).params


def _bias_sweeps_sql(sweeps: int) -> str:
    ctes = [f"l AS MATERIALIZED ({LATEST_REVIEWS_SQL})",
            "u0 AS MATERIALIZED (SELECT reviewerID, 0.0::DOUBLE AS bu FROM l GROUP BY reviewerID)",
            "i0 AS MATERIALIZED (SELECT itemID, 0.0::DOUBLE AS bi FROM l GROUP BY itemID)"]
    for k in range(1, sweeps + 1):
        ctes.append(f"a{k} AS MATERIALIZED (SELECT avg(rating - bu - bi) AS a FROM l JOIN u{k-1} USING (reviewerID) JOIN i{k-1} USING (itemID))")
        ctes.append(f"u{k} AS MATERIALIZED (SELECT reviewerID, avg(rating - (SELECT a FROM a{k}) - bi) AS bu FROM l JOIN i{k-1} USING (itemID) GROUP BY reviewerID)")
        ctes.append(f"i{k} AS MATERIALIZED (SELECT itemID, avg(rating - (SELECT a FROM a{k}) - bu) AS bi FROM l JOIN u{k} USING (reviewerID) GROUP BY itemID)")
    k = sweeps
    return ("WITH " + ",\n".join(ctes) + f"""
SELECT 'global' AS field, NULL::VARCHAR AS id, a AS value FROM a{k}
UNION ALL SELECT 'user', reviewerID, bu FROM u{k}
UNION ALL SELECT 'item', itemID, bi FROM i{k}""")


BIAS_MODEL_SQL = _bias_sweeps_sql(10)


def regularized_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.fit_regularized_baseline(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), 3, 15, 10).params


def baseline_sweeps_sql(source: str, epochs: int, reg_user: float, reg_item: float) -> str:
    """DuckDB text of the shrunken baseline over the rows of ``source``; ends with CTEs
    ``mu``, ``u<epochs>`` and ``i<epochs>``."""
    ctes = [f"l AS MATERIALIZED ({source})",
            "mu AS MATERIALIZED (SELECT avg(rating) AS mu FROM l)",
            "u0 AS MATERIALIZED (SELECT reviewerID, 0.0::DOUBLE AS bu FROM l GROUP BY reviewerID)"]
    for k in range(1, epochs + 1):
        ctes.append(f"i{k} AS MATERIALIZED (SELECT itemID, sum(rating - (SELECT mu FROM mu) - bu) / ({reg_item} + count(*)) AS bi FROM l JOIN u{k-1} USING (reviewerID) GROUP BY itemID)")
        ctes.append(f"u{k} AS MATERIALIZED (SELECT reviewerID, sum(rating - (SELECT mu FROM mu) - bi) / ({reg_user} + count(*)) AS bu FROM l JOIN i{k} USING (itemID) GROUP BY reviewerID)")
    return "WITH " + ",\n".join(ctes)


REGULARIZED_BASELINE_SQL = baseline_sweeps_sql(LATEST_REVIEWS_SQL, 3, 15, 10) + """
SELECT 'global' AS field, NULL::VARCHAR AS id, mu AS value FROM mu
UNION ALL SELECT 'user', reviewerID, bu FROM u3
UNION ALL SELECT 'item', itemID, bi FROM i3"""


def resume_baseline_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 epochs of the shrunken baseline, checkpointed per epoch in a folder named for the
    input's version and the settings, so a stopped run resumes where it left off and a changed
    table starts afresh."""
    epochs, reg_user, reg_item = 20, 15, 10
    source = table_path(data_dir, "train_reviews")
    tag = hashlib.md5(f"{source}|{source_version(spark, source)}|{epochs}|{reg_user}|{reg_item}".encode()).hexdigest()[:16]
    folder = f"{shared_dir(spark)}/reviewlab/resume_baseline_training/{tag}"
    return ratings.fit_regularized_baseline_resumable(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), folder, epochs, reg_user, reg_item)


RESUME_BASELINE_TRAINING_SQL = baseline_sweeps_sql(LATEST_REVIEWS_SQL, 20, 15, 10) + """
SELECT 'global' AS field, NULL::VARCHAR AS id, mu AS value, 20 AS epoch FROM mu
UNION ALL SELECT 'user', reviewerID, bu, 20 FROM u20
UNION ALL SELECT 'item', itemID, bi, 20 FROM i20"""


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the shrunken baseline (3 sweeps) over a penalty grid, all points
    fitted together; ``best`` marks the minimum (ties: smaller reg_user, then reg_item)."""
    split = split_last_out(spark, data_dir).cache()
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "validation")
    grid = [(u, i) for u in (5, 15, 25) for i in (5, 10, 20)]
    mu, users, items = ratings.fit_regularized_baseline_grid(train, grid, 3)
    points = F.explode(F.array(*[F.lit(g) for g in range(len(grid))]))
    scored = valid.select("reviewerID", "itemID", "rating", points.alias("_g")).join(
        users, ["_g", "reviewerID"], "left").join(items, ["_g", "itemID"], "left")
    pred = clamp(F.lit(mu) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0)), 1.0, 5.0)
    rmse = scored.groupBy("_g").agg(F.sqrt(F.avg(F.pow(pred - F.col("rating"), 2))).alias("rmse"))
    names = spark.createDataFrame([(g, u, i) for g, (u, i) in enumerate(grid)], "_g int, reg_user int, reg_item int")
    table = F.broadcast(names).join(rmse, "_g").select("reg_user", "reg_item", "rmse")
    return table.withColumn("best", F.row_number().over(Window.orderBy("rmse", "reg_user", "reg_item")) == 1)


def _grid_sql() -> str:
    parts = []
    for u in (5, 15, 25):
        for i in (5, 10, 20):
            body = baseline_sweeps_sql(f"SELECT * FROM ({LLO_SQL}) WHERE split = 'train'", 3, u, i)
            parts.append(body + f"""
SELECT {u} AS reg_user, {i} AS reg_item,
       sqrt(avg((least(5, greatest(1, (SELECT mu FROM mu) + coalesce(bu, 0) + coalesce(bi, 0))) - v.rating) ^ 2)) AS rmse
FROM (SELECT * FROM ({LLO_SQL}) WHERE split = 'validation') v LEFT JOIN u3 USING (reviewerID) LEFT JOIN i3 USING (itemID)""")
    union = " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    return f"""SELECT reg_user, reg_item, rmse,
       row_number() OVER (ORDER BY rmse, reg_user, reg_item) = 1 AS best FROM ({union})"""


GRID_SEARCH_SQL = _grid_sql()


def backoff_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ratings.backoff_predictions(query_pairs(spark, data_dir), latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))
    return out.select("seq", "prediction", "source")


BACKOFF_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}), q AS ({RATING_PAIRS_SQL}),
     p AS (SELECT reviewerID, itemID, avg(rating) AS pm FROM l GROUP BY ALL),
     u AS (SELECT reviewerID, avg(rating) AS um FROM l GROUP BY ALL),
     i AS (SELECT itemID, avg(rating) AS im FROM l GROUP BY ALL)
SELECT seq, coalesce(pm, um, im, (SELECT avg(rating) FROM l)) AS prediction,
       CASE WHEN pm IS NOT NULL THEN 'pair' WHEN um IS NOT NULL THEN 'user' WHEN im IS NOT NULL THEN 'item' ELSE 'global' END AS source
FROM q LEFT JOIN p USING (reviewerID, itemID) LEFT JOIN u USING (reviewerID) LEFT JOIN i USING (itemID)
"""
BACKOFF_PREDICTIONS_SQL = BACKOFF_SQL


def snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating queries scored by the stored snapshot, clamped to [1, 5]."""
    params = ratings.snapshot_params(read_table(spark, data_dir, "model_params"), SNAPSHOT_RUN, SNAPSHOT_EPOCH)
    scored = ratings.score_pairs(query_pairs(spark, data_dir), params)
    return scored.withColumn("pair_key", F.concat(F.col("reviewerID"), F.lit("-"), F.col("itemID")))


def score_pairs_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rating queries from the stored snapshot and write the submission CSV."""
    out = snapshot_scores(spark, data_dir).select("seq", "pair_key", "prediction")
    write_pair_predictions(out, new_output_dir(spark, "score_pairs_from_snapshot"))
    return out


SNAPSHOT_SCORES_SQL = f"""
WITH q AS ({RATING_PAIRS_SQL}),
     p AS (SELECT * FROM model_params WHERE run_id = '{SNAPSHOT_RUN}' AND epoch = {SNAPSHOT_EPOCH}),
     g AS (SELECT bias FROM p WHERE field = 'global'),
     u AS (SELECT entity AS reviewerID, bias AS bu, factors AS pu FROM p WHERE field = 'user'),
     i AS (SELECT entity AS itemID, bias AS bi, factors AS qi FROM p WHERE field = 'item'),
     s AS (SELECT seq, reviewerID, itemID,
                  (SELECT bias FROM g) + coalesce(bu, 0) + coalesce(bi, 0)
                  + coalesce(list_sum(list_transform(list_zip(pu, qi), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), 0) AS raw
           FROM q LEFT JOIN u USING (reviewerID) LEFT JOIN i USING (itemID))
SELECT seq, reviewerID, itemID, raw, reviewerID || '-' || itemID AS pair_key, least(5, greatest(1, raw)) AS prediction FROM s
"""
SCORE_PAIRS_FROM_SNAPSHOT_SQL = f"SELECT seq, pair_key, prediction FROM ({SNAPSHOT_SCORES_SQL})"


def cold_user_override(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = snapshot_scores(spark, data_dir).withColumnRenamed("prediction", "score")
    out = ratings.cold_user_override(scored, latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))
    return out.select("seq", "score", "prediction", "overridden")


COLD_USER_OVERRIDE_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}), s AS ({SNAPSHOT_SCORES_SQL}),
     u AS (SELECT reviewerID, count(*) AS nu FROM l GROUP BY ALL),
     i AS (SELECT itemID, count(*) AS ni, avg(rating) AS im FROM l GROUP BY ALL)
SELECT seq, least(5, greatest(1, raw)) AS score,
       CASE WHEN coalesce(nu, 0) <= 2 AND coalesce(ni, 0) > 5 THEN im ELSE least(5, greatest(1, raw)) END AS prediction,
       coalesce(nu, 0) <= 2 AND coalesce(ni, 0) > 5 AS overridden
FROM s LEFT JOIN u USING (reviewerID) LEFT JOIN i USING (itemID)
"""


def average_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.average_checkpoints(read_table(spark, data_dir, "model_params"), SNAPSHOT_RUN, 750)


AVERAGE_CHECKPOINTS_SQL = f"""
WITH p AS (SELECT * FROM model_params WHERE run_id = '{SNAPSHOT_RUN}' AND epoch >= 750),
     b AS (SELECT field, entity, avg(bias) AS bias, count(*) AS n_snapshots FROM p GROUP BY field, entity),
     c AS (SELECT field, entity, pos, avg(v) AS m FROM (SELECT field, entity, unnest(factors) AS v,
                 unnest(generate_series(1, len(factors))) AS pos FROM p) GROUP BY field, entity, pos),
     f AS (SELECT field, entity, list(m ORDER BY pos) AS factors FROM c GROUP BY field, entity)
SELECT b.field, b.entity, b.bias, f.factors, b.n_snapshots FROM b LEFT JOIN f
  ON b.field = f.field AND b.entity IS NOT DISTINCT FROM f.entity
"""


def rating_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative distributions of actual training ratings and of snapshot predictions."""
    actual = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS).select(F.lit("actual").alias("set"), F.col("rating").alias("value"))
    predicted = snapshot_scores(spark, data_dir).select(F.lit("predicted").alias("set"), F.col("prediction").alias("value"))
    return ecdf(actual.unionByName(predicted), "value", "set")


RATING_ECDF_SQL = f"""
WITH v AS (SELECT 'actual' AS set, rating AS value FROM ({LATEST_REVIEWS_SQL})
           UNION ALL SELECT 'predicted', least(5, greatest(1, raw)) FROM ({SNAPSHOT_SCORES_SQL})),
     h AS (SELECT set, value, count(*) AS n FROM v GROUP BY ALL)
SELECT set, value, n, sum(n) OVER (PARTITION BY set ORDER BY value) / sum(n) OVER (PARTITION BY set) AS cum_share FROM h
"""


def rating_error_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the shrunken baseline and of the item mean on each user's last review, by how many
    earlier ratings the user and the item have."""
    split = split_last_out(spark, data_dir).cache()
    train, valid = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")
    scored = ratings.ItemMeanModel.fit(train).transform(ratings.fit_regularized_baseline(train, 3).transform(valid, "baseline"), "item_mean")
    for key, name in (("reviewerID", "user"), ("itemID", "item")):
        scored = scored.join(train.groupBy(key).agg(F.count(F.lit(1)).alias(f"_{name}")), key, "left").fillna(0, [f"_{name}"])

    def mse(prediction: str):
        return F.avg(F.pow(F.col(prediction) - F.col("rating"), 2)).alias(f"{prediction}_mse")

    user = F.when(F.col("_user") <= 2, "0-2").when(F.col("_user") <= 5, "3-5").otherwise("6+").alias("user_history")
    item = F.when(F.col("_item") <= 5, "0-5").otherwise("6+").alias("item_history")
    found = scored.groupBy(user, item).agg(F.count(F.lit(1)).alias("n"), mse("baseline"), mse("item_mean"))
    return found.withColumn("use_item_mean", F.col("item_mean_mse") < F.col("baseline_mse") - 1e-9)


RATING_ERROR_BY_HISTORY_SQL = baseline_sweeps_sql(f"SELECT * FROM ({LLO_SQL}) WHERE split = 'train'", 3, 15, 10) + f""",
v AS (SELECT rating, least(5, greatest(1, (SELECT mu FROM mu) + coalesce(bu, 0) + coalesce(bi, 0))) AS b,
             coalesce(im, (SELECT mu FROM mu)) AS m, coalesce(nu, 0) AS nu, coalesce(ni, 0) AS ni
      FROM (SELECT * FROM ({LLO_SQL}) WHERE split = 'validation') s LEFT JOIN u3 USING (reviewerID) LEFT JOIN i3 USING (itemID)
           LEFT JOIN (SELECT reviewerID, count(*) AS nu FROM l GROUP BY reviewerID) USING (reviewerID)
           LEFT JOIN (SELECT itemID, count(*) AS ni, avg(rating) AS im FROM l GROUP BY itemID) USING (itemID)),
g AS (SELECT CASE WHEN nu <= 2 THEN '0-2' WHEN nu <= 5 THEN '3-5' ELSE '6+' END AS user_history,
             CASE WHEN ni <= 5 THEN '0-5' ELSE '6+' END AS item_history, count(*) AS n,
             avg((b - rating) ^ 2) AS baseline_mse, avg((m - rating) ^ 2) AS item_mean_mse FROM v GROUP BY ALL)
SELECT *, item_mean_mse < baseline_mse - 1e-9 AS use_item_mean FROM g"""
