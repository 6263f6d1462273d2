"""Rating-model jobs on the leave-last-out split, and the end-to-end rating and purchase jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import cleaning, deep_fm as dfm, factorization, features, ratings, recommend as rec, splits
from reviewlab.operators.evaluate import regression_metrics
from reviewlab.operators.ranking import backfill
from reviewlab.plans.common import INTERACTION_COLUMNS, RATING_PAIRS_SQL, latest_train_reviews, query_pairs, train_reviews
from reviewlab.plans.ratings import LLO_SQL, split_last_out
from reviewlab.session import cut_lineage, new_output_dir
from reviewlab.sources.files import write_pair_predictions

USER, ITEM = "reviewerID", "itemID"


def _split(spark: SparkSession, data_dir: str):
    s = split_last_out(spark, data_dir).cache()
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "validation")


def linear_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression on the one-hot encoded user and item with a 1e-3 penalty on squared weights,
    scored on each user's last review. An unseen side contributes 0.

    A factorization machine without factors is this model, and it keeps the weights in a table.
    """
    train, valid = _split(spark, data_dir)
    model = factorization.fit_field_fm(train, [USER, ITEM], rank=0, epochs=2, reg_w=1e-3 * train.count(), sweeps=10)
    return model.transform(valid).select("reviewHash", "rating", "prediction")


def biased_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biases plus rank-16 factors (shrunken baseline, then ALS on the residuals); the
    parameter table is written beside the predictions."""
    train, valid = _split(spark, data_dir)
    table = ratings.fit_biased_mf(train, rank=16, reg=0.8, epochs=25)
    table.write.parquet(f"{new_output_dir(spark, 'biased_mf')}/parameters")
    return ratings.score_with_table(valid, table).select("reviewHash", "rating", "prediction")


def implicit_feedback_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVD++ of rank 20 scored on the held-out last reviews."""
    train, valid = _split(spark, data_dir)
    model = factorization.fit_implicit_mf(train, rank=20, epochs=3)
    return model.transform(valid).select("reviewHash", "rating", "prediction")


FM_FIELDS = ["reviewerID", "itemID", "categoryID", "qid"]


def _mse(scored: DataFrame) -> float:
    return float(scored.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).first()[0] or 0.0)


def fm_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-64 factorization machine over user, item, category and popularity decile, scored on each
    user's last review; the model is saved and its validation MSE recorded after every epoch."""
    prepared = cleaning.prepare_reviews(train_reviews(spark, data_dir), columns=["reviewHash", "seq", *FM_FIELDS, "rating"])
    split = splits.leave_last_out(cleaning.drop_placeholder(prepared)).cache()
    train, valid = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")
    out = new_output_dir(spark, "fm_regressor")
    history = []

    def after_epoch(epoch, model):
        model.save(f"{out}/models/epoch={epoch}")
        history.append((epoch, _mse(model.transform(valid))))

    model = factorization.fit_field_fm(train, FM_FIELDS, rank=64, epochs=2, on_epoch=after_epoch)
    spark.createDataFrame(history, "epoch int, validation_mse double").write.parquet(f"{out}/metrics")
    return model.transform(valid).select("reviewHash", "rating", "prediction")


def saved_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains a factorization machine on all but each user's last review, saves it, and scores the last
    reviews and the rating queries with the model loaded from the saved files (``prediction``), beside the
    scores it gave before (``fitted``). Writes the queries' submission in query order."""
    train, valid = _split(spark, data_dir)
    out = new_output_dir(spark, "saved_model_scoring_job")
    model = factorization.fit_field_fm(train, [USER, ITEM], rank=8, epochs=3)
    model.save(f"{out}/model")
    loaded = factorization.FieldFM.load(spark, f"{out}/model")
    rows = valid.select(F.lit("validation").alias("part"), "seq", USER, ITEM, "rating").unionByName(
        query_pairs(spark, data_dir).select(F.lit("query").alias("part"), "seq", USER, ITEM, F.lit(None).cast("double").alias("rating")))
    scored = cut_lineage(loaded.transform(model.transform(rows, "fitted")))
    queries = scored.filter(F.col("part") == "query").withColumn("pair_key", F.concat_ws("-", USER, ITEM))
    write_pair_predictions(queries, f"{out}/submission")
    return scored


DEEP_FM_FIELDS = ["reviewerID", "itemID", "categoryID"]


def deep_fm(spark: SparkSession, data_dir: str, epochs: int = 4) -> DataFrame:
    """Compressed-interaction deep factorization model (linear part, cross network of two
    16-channel layers, MLP of 64 and 64 units with dropout 0.2) over user, item and category
    embeddings of width 16, trained data-parallel on all but each user's last review and
    scored, unclamped, on the held-out last reviews with the epoch of lowest validation MSE
    (the model overfits these small tables after a few epochs). The parameters and the
    training and validation MSE are written after every epoch."""
    reviews = latest_train_reviews(spark, data_dir, [*DEEP_FM_FIELDS, "rating"])
    split = splits.leave_last_out(reviews).cache()
    train, valid = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")
    out = new_output_dir(spark, "deep_fm")
    arch = dfm.Architecture(len(DEEP_FM_FIELDS), 16, mlp_dims=(64, 64), cross_sizes=(16, 16), dropout=0.2)
    history, best = [], {}

    def after_epoch(epoch, model, train_mse):
        codes, dense = model.parameters()
        codes.write.parquet(f"{out}/parameters/epoch={epoch}/codes")
        dense.write.parquet(f"{out}/parameters/epoch={epoch}/dense")
        scored = model.transform(valid, ["rating"])
        mse = float(scored.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).first()[0] or 0.0)
        history.append((epoch, train_mse, mse))
        if not best or mse < best["mse"]:
            best.update(mse=mse, model=model)

    dfm.fit_deep_fm(train, DEEP_FM_FIELDS, arch=arch, epochs=epochs, lr=3e-3, emb_lr=0.05, decay=1e-3,
                    batch_size=128, on_epoch=after_epoch)
    spark.createDataFrame(history, "epoch int, train_mse double, validation_mse double").write.parquet(f"{out}/metrics")
    return best["model"].transform(valid, ["reviewHash", "rating"])


def rating_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but each user's last review, record validation MSE per epoch, save the
    parameters, score every rating query (unseen users or items fall back to the biases that
    exist, then the global mean) and write the submission in query order."""
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    split = splits.leave_last_out(reviews).cache()
    train, valid = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")
    out = new_output_dir(spark, "rating_prediction_job")
    history = []

    def after_epoch(epoch, model):
        history.append((epoch, _mse(model.transform(valid))))

    model = factorization.fit_field_fm(train, [USER, ITEM], rank=8, epochs=4, on_epoch=after_epoch)
    spark.createDataFrame(history, "epoch int, validation_mse double").write.parquet(f"{out}/metrics")
    model.save(f"{out}/model")
    pairs = query_pairs(spark, data_dir, "rating_queries")
    scored = model.transform(pairs).select(
        "seq", F.concat(F.col(USER), F.lit("-"), F.col(ITEM)).alias("pair_key"), "prediction")
    write_pair_predictions(scored, f"{out}/submission")
    return scored


def pair_scores(train: DataFrame, pairs: DataFrame, sims: DataFrame) -> DataFrame:
    """Per query row: the item's reviewer count (``pop``) and its neighbourhood score, the sum
    of cosine similarities from the user's reviewed items to it over the user's item count
    (``sim_score``); whether the pair was already reviewed (``seen``). Only the requested
    pairs are scored: user history joined to the kept neighbour lists, then grouped."""
    hist = train.select(USER, ITEM).distinct()
    nu = hist.groupBy(USER).agg(F.count(F.lit(1)).alias("_nu"))
    links = sims.select(F.col(ITEM).alias("_j"), F.col("neighbourID").alias(ITEM), "sim")
    wanted = pairs.select(USER, ITEM).distinct()
    sums = wanted.join(hist.withColumnRenamed(ITEM, "_j"), USER).join(links, ["_j", ITEM]).groupBy(USER, ITEM).agg(
        F.sum("sim").alias("_s"))
    pop = hist.groupBy(ITEM).agg(F.count(F.lit(1)).alias("pop"))
    out = pairs.join(sums, [USER, ITEM], "left").join(nu, USER, "left").join(pop, ITEM, "left").join(
        hist.withColumn("seen", F.lit(True)), [USER, ITEM], "left")
    return out.select(*pairs.columns, F.coalesce("pop", F.lit(0)).alias("pop"),
                      F.coalesce(F.col("_s") / F.col("_nu"), F.lit(0.0)).alias("sim_score"),
                      F.coalesce("seen", F.lit(False)).alias("seen"))


def rank_pairs(scored: DataFrame) -> DataFrame:
    """Add ``_rp`` and ``_rs``: the average ranks of popularity and similarity over the pairs,
    scaled to 0..1 (distributed ranks on the value histograms)."""
    from reviewlab.operators.ordering import average_rank
    scored = cut_lineage(scored)
    n = max(scored.count(), 1)
    ranked = cut_lineage(average_rank(cut_lineage(average_rank(scored, "pop", name="_rp")), "sim_score", name="_rs"))
    return ranked.withColumns({"_rp": F.col("_rp") / n, "_rs": F.col("_rs") / n})


def blended_decision(ranked: DataFrame, weight: float, cut: float) -> DataFrame:
    """1 for pairs already reviewed, else for pairs whose blend ``weight * popularity rank +
    (1 - weight) * similarity rank`` (ranks scaled to 0..1 over the pairs) exceeds ``cut``."""
    blend = F.lit(weight) * F.col("_rp") + F.lit(1 - weight) * F.col("_rs")
    return ranked.withColumn("prediction", (F.col("seen") | (blend > F.lit(cut))).cast("int")).drop("_rp", "_rs")


BLEND_WEIGHTS = (0.5, 0.6, 0.7, 0.8, 0.9)
CUTS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def choose_blend(ranked: DataFrame, label: str = "purchased") -> list[tuple[float, float, float]]:
    """Held-out accuracy of every (weight, cut) pair, all in one aggregate pass."""
    grid = [(w, c) for w in BLEND_WEIGHTS for c in CUTS]

    def hit(w, c):
        blend = F.lit(w) * F.col("_rp") + F.lit(1 - w) * F.col("_rs")
        return ((F.col("seen") | (blend > F.lit(c))).cast("int") == F.col(label)).cast("double")

    row = ranked.agg(*[F.avg(hit(w, c)).alias(f"t{i}") for i, (w, c) in enumerate(grid)]).first()
    return [(w, c, float(row[f"t{i}"])) for i, (w, c) in enumerate(grid)]


def purchase_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase (= reviewed) decisions for the purchase queries from item-cosine neighbourhood
    scores blended with item popularity. The blend weight and the rank cut are chosen on
    balanced held-out pairs
    (each user's last review against one never-reviewed item), whose accuracy is written to a
    metrics table next to the rule that says 1 for the 10% most-reviewed items."""
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    out = new_output_dir(spark, "purchase_prediction_job")
    codes = features.codes_for(features.factorize(reviews), ITEM, "code")
    check = splits.balanced_pairs(reviews, codes)
    held_train = splits.leave_last_out(reviews).filter(F.col("split") == "train").cache()
    judged = rank_pairs(pair_scores(held_train, check, rec.item_cosine(held_train))).cache()
    trials = choose_blend(judged)
    weight, cut, _ = max(trials, key=lambda t: (t[2], -abs(t[1] - 0.5), -t[0]))
    n_items = held_train.select(ITEM).distinct().count()
    top = rec.item_popularity(held_train).filter(F.col("rank_pos") < max(1, int(0.1 * n_items))).select(ITEM, F.lit(1).alias("_top"))
    popular = judged.join(top, ITEM, "left").agg(
        F.avg((F.coalesce("_top", F.lit(0)) == F.col("purchased")).cast("double"))).first()[0]
    spark.createDataFrame([(w, c, a, (w, c) == (weight, cut), float(popular)) for w, c, a in trials],
                          "weight double, cut double, accuracy double, chosen boolean, popular_10pct_accuracy double"
                          ).write.parquet(f"{out}/metrics")
    pairs = query_pairs(spark, data_dir, "purchase_queries")
    decided = blended_decision(rank_pairs(pair_scores(reviews, pairs, rec.item_cosine(reviews))), weight, cut).select(
        "seq", F.concat(F.col(USER), F.lit("-"), F.col(ITEM)).alias("pair_key"), "prediction")
    write_pair_predictions(decided, f"{out}/submission")
    return decided


def model_input_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded training, validation and query rows for a rating model that is trained elsewhere, written by
    part, with the code table and the number of codes of every field.

    A query's category is that of its item's first review. Missing codes come from the next query row that
    has one."""
    reviews = latest_train_reviews(spark, data_dir, [USER, ITEM, "rating", "categoryID"]).withColumn("categoryID", F.col("categoryID").cast("string"))
    names = {USER: "uid", ITEM: "pid", "categoryID": "cid"}
    out = new_output_dir(spark, "model_input_export_job")
    features.factorize(reviews, tuple(names)).write.partitionBy("field").parquet(f"{out}/codes")
    codes = spark.read.parquet(f"{out}/codes").select("field", F.col("value").cast("string").alias("value"), "code")
    codes.groupBy("field").agg(F.count(F.lit(1)).alias("n_codes")).write.parquet(f"{out}/sizes")

    coded = features.add_codes(splits.leave_last_out(reviews), codes, names)
    category = coded.groupBy(ITEM).agg(F.min_by("cid", "seq").alias("cid"))
    queries = features.add_codes(query_pairs(spark, data_dir), codes, {USER: "uid", ITEM: "pid"}).join(category, ITEM, "left")
    filled = backfill(cut_lineage(queries.select("seq", *names.values())), list(names.values()))
    rows = coded.select(F.col("split").alias("part"), "seq", *names.values(), F.col("rating").alias("label")).unionByName(
        filled.select(F.lit("query").alias("part"), "seq", *(F.col(f"{c}_filled").alias(c) for c in names.values()), F.lit(None).cast("double").alias("label")))
    rows.write.partitionBy("part").parquet(f"{out}/rows")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows").select(rows.columns)


MODEL_INPUT_EXPORT_SQL = f"""
WITH l AS ({LLO_SQL}),
     u AS (SELECT reviewerID, row_number() OVER (ORDER BY min(seq), reviewerID) - 1 AS uid FROM l GROUP BY reviewerID),
     i AS (SELECT itemID, row_number() OVER (ORDER BY min(seq), itemID) - 1 AS pid, arg_min(categoryID, seq) AS categoryID FROM l GROUP BY itemID),
     c AS (SELECT categoryID, row_number() OVER (ORDER BY min(seq), categoryID) - 1 AS cid FROM l GROUP BY categoryID),
     q AS (SELECT seq, uid, pid, cid FROM ({RATING_PAIRS_SQL}) LEFT JOIN u USING (reviewerID) LEFT JOIN i USING (itemID) LEFT JOIN c USING (categoryID))
SELECT split AS part, seq, uid, pid, cid, rating AS label
FROM l JOIN u USING (reviewerID) JOIN (SELECT itemID, pid FROM i) USING (itemID) JOIN c USING (categoryID)
UNION ALL
SELECT 'query', seq, first(uid IGNORE NULLS) OVER later, first(pid IGNORE NULLS) OVER later, first(cid IGNORE NULLS) OVER later, NULL
FROM q WINDOW later AS (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def _factor_model(train: DataFrame):
    return factorization.fit_field_fm(train, [USER, ITEM], rank=8, epochs=3)


RATING_MODELS = {
    "baseline": lambda train: ratings.fit_regularized_baseline(train, 3),
    "factors": _factor_model,
    "implicit_factors": lambda train: factorization.fit_implicit_mf(train, rank=8, epochs=2),
    "item_mean": ratings.ItemMeanModel.fit,
}


def rating_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits every rating model on the same older reviews and chooses the one with the lowest error on each
    user's newest review; the second newest are the test set. The chosen model is fitted again on all
    reviews and scores every rating query; the submission is written in query order."""
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    parts = splits.temporal_split_three(reviews, newest="validation").cache()
    train, judged = parts.filter(F.col("split") == "train"), parts.filter(F.col("split").isin("validation", "test"))
    sizes = {r["split"]: r["count"] for r in judged.groupBy("split").count().collect()}
    found = []
    for name, fit in RATING_MODELS.items():
        scored = fit(train).transform(judged.select("split", USER, ITEM, "rating"))
        errors = {r["split"]: r["rmse"] for r in regression_metrics(scored, by=["split"]).collect()}
        found.append((name, sizes.get("validation", 0), errors.get("validation"), sizes.get("test", 0), errors.get("test")))
    chosen = min(found, key=lambda r: (float("inf") if r[2] is None else r[2], r[0]))[0]

    scored = RATING_MODELS[chosen](reviews).transform(query_pairs(spark, data_dir)).withColumn("pair_key", F.concat_ws("-", USER, ITEM))
    write_pair_predictions(scored, f"{new_output_dir(spark, 'rating_model_selection_job')}/submission")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in found],
                                 "model string, n_validation long, validation_rmse double, n_test long, test_rmse double, chosen boolean")
