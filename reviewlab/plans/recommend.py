"""Recommendation and purchase-prediction jobs, and the lookups that attach codes and scores
to query pairs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import cleaning, features, ratings, recommend as rec, splits, stats
from reviewlab.operators.evaluate import precision_recall_at, purchase_rule_accuracy
from reviewlab.operators.ordering import with_running_sum
from reviewlab.plans.cleaning import PREPARE_REVIEWS_SQL
from reviewlab.plans.common import (
    INTERACTION_COLUMNS, LATEST_REVIEWS_SQL, PURCHASE_PAIRS_SQL, RATING_PAIRS_SQL, latest_train_reviews, query_pairs, train_reviews,
)
from reviewlab.session import cut_lineage
from reviewlab.sources.tables import read_table

USER, ITEM = "reviewerID", "itemID"


def all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train_reviews row except the placeholder (no deduplication)."""
    return cleaning.drop_placeholder(train_reviews(spark, data_dir))


def popularity_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.popularity_recommender(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), k=10)


POPULARITY_RECOMMENDER_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}), seen AS (SELECT DISTINCT reviewerID, itemID FROM l),
     pop AS (SELECT itemID, count(*) AS score FROM seen GROUP BY itemID),
     c AS (SELECT u.reviewerID, p.itemID, p.score FROM (SELECT DISTINCT reviewerID FROM seen) u, pop p
           WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.reviewerID = u.reviewerID AND s.itemID = p.itemID))
SELECT reviewerID, itemID, score, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY score DESC, itemID)::INT AS pos FROM c) WHERE pos <= 10
"""


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.item_cosine(all_reviews(spark, data_dir)).select(ITEM, "neighbourID", "sim", "common_users")


COSINE_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT reviewerID, itemID FROM train_reviews WHERE reviewHash IS DISTINCT FROM 'R0'),
     n AS (SELECT itemID, count(*) AS n FROM e GROUP BY itemID),
     c AS (SELECT a.itemID, b.itemID AS neighbourID, count(*) AS common_users FROM e a JOIN e b
           ON a.reviewerID = b.reviewerID AND a.itemID <> b.itemID GROUP BY ALL)
SELECT c.itemID, neighbourID, common_users / sqrt(na.n * nb.n) AS sim, common_users
FROM c JOIN n na ON na.itemID = c.itemID JOIN n nb ON nb.itemID = c.neighbourID
"""

ITEM_COSINE_SQL = f"""
SELECT itemID, neighbourID, sim, common_users FROM (
  SELECT *, row_number() OVER (PARTITION BY itemID ORDER BY round(sim, 12) DESC, neighbourID) AS r FROM ({COSINE_PAIRS_SQL}) WHERE sim > 0.001)
WHERE r <= 64
"""


def item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.item_pearson(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


ITEM_PEARSON_SQL = f"""
WITH p AS (SELECT reviewerID, itemID, avg(rating) AS r FROM ({LATEST_REVIEWS_SQL}) GROUP BY ALL),
     m AS (SELECT itemID, avg(r) AS m FROM p GROUP BY itemID),
     c AS (SELECT reviewerID, itemID, r - m AS c FROM p JOIN m USING (itemID)),
     s AS (SELECT a.itemID, b.itemID AS neighbourID, sum(a.c * b.c) AS num, sum(a.c * a.c) AS da, sum(b.c * b.c) AS db
           FROM c a JOIN c b ON a.reviewerID = b.reviewerID AND a.itemID <> b.itemID GROUP BY ALL)
SELECT itemID, neighbourID, sim FROM (
  SELECT itemID, neighbourID, num / sqrt(da * db) AS sim,
         row_number() OVER (PARTITION BY itemID ORDER BY round(num / sqrt(da * db), 12) DESC, neighbourID) AS r
  FROM s WHERE da * db > 0 AND num / sqrt(da * db) > 0.001)
WHERE r <= 64
"""


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = all_reviews(spark, data_dir)
    return rec.recommend(reviews, rec.item_cosine(reviews), k=50)


RECOMMEND_ITEMS_SQL = f"""
WITH e AS (SELECT DISTINCT reviewerID, itemID FROM train_reviews WHERE reviewHash IS DISTINCT FROM 'R0'),
     nu AS (SELECT reviewerID, count(*) AS nu FROM e GROUP BY ALL),
     sims AS ({ITEM_COSINE_SQL}),
     c AS (SELECT e.reviewerID, s.neighbourID AS itemID, sum(s.sim) / any_value(nu.nu) AS score
           FROM e JOIN sims s USING (itemID) JOIN nu USING (reviewerID)
           WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.reviewerID = e.reviewerID AND x.itemID = s.neighbourID)
           GROUP BY e.reviewerID, s.neighbourID),
     r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY round(score, 12) DESC, itemID)::INT AS pos FROM c)
           WHERE pos <= 50),
     pop AS (SELECT itemID, count(*)::DOUBLE AS score FROM e GROUP BY itemID),
     cold AS (SELECT DISTINCT reviewerID FROM e WHERE reviewerID NOT IN (SELECT reviewerID FROM r)),
     fb AS (SELECT * FROM (SELECT u.reviewerID, p.itemID, p.score,
                  row_number() OVER (PARTITION BY u.reviewerID ORDER BY p.score DESC, p.itemID)::INT AS pos
           FROM cold u, pop p WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.reviewerID = u.reviewerID AND x.itemID = p.itemID))
           WHERE pos <= 50)
SELECT reviewerID, itemID, score, pos FROM r UNION ALL SELECT reviewerID, itemID, score, pos FROM fb
"""


def _purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = query_pairs(spark, data_dir, "purchase_queries")
    return pairs.withColumn("pair_key", F.concat(F.col(USER), F.lit("-"), F.col(ITEM)))


def purchase_by_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the query pair is among the user's recommendations and no other query row with
    the same pair key ties it for first place."""
    pairs = _purchase_pairs(spark, data_dir)
    reviews = all_reviews(spark, data_dir)
    users = reviews.select(USER).join(pairs.select(USER), USER, "left_semi")
    recs = rec.recommend(reviews, rec.item_cosine(reviews), users=users, k=50).select(USER, ITEM, F.col("score").alias("_score"))
    # Kept once: the tie check reads the scored queries three times and the final join once more.
    joined = pairs.join(recs, [USER, ITEM], "left").persist(StorageLevel.MEMORY_AND_DISK)
    survivors = rec_best(joined)
    return joined.join(survivors, "seq", "left").select(
        "seq", "pair_key", F.coalesce(F.col("_win"), F.lit(0)).cast("int").alias("prediction"))


def rec_best(joined: DataFrame) -> DataFrame:
    from reviewlab.operators.ranking import best_per_key
    kept = best_per_key(joined.filter(F.col("pair_key").isNotNull()), "pair_key", "_score")
    return kept.filter(F.col("_score").isNotNull()).select("seq", F.lit(1).alias("_win"))


PURCHASE_BY_BEST_MATCH_SQL = f"""
WITH q AS (SELECT *, reviewerID || '-' || itemID AS pair_key FROM ({PURCHASE_PAIRS_SQL})),
     r AS ({RECOMMEND_ITEMS_SQL}),
     j AS (SELECT q.seq, q.pair_key, r.score FROM q LEFT JOIN r USING (reviewerID, itemID)),
     t AS (SELECT *, count(*) FILTER (WHERE score IS NOT NULL) OVER (PARTITION BY pair_key, score) AS n_same,
                  max(score) OVER (PARTITION BY pair_key) AS top FROM j)
SELECT seq, pair_key, CASE WHEN score IS NOT NULL AND score = top AND n_same = 1 AND pair_key IS NOT NULL THEN 1 ELSE 0 END AS prediction FROM t
"""


def purchase_by_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the item is in the user's top-50 list; users unseen in training get the
    popularity list."""
    pairs = _purchase_pairs(spark, data_dir)
    reviews = all_reviews(spark, data_dir)
    users = pairs.select(USER).filter(F.col(USER).isNotNull())
    recs = rec.recommend(reviews, rec.item_cosine(reviews), users=users, k=50).select(USER, ITEM, F.lit(1).alias("_hit"))
    return pairs.join(recs, [USER, ITEM], "left").select(
        "seq", "pair_key", F.coalesce("_hit", F.lit(0)).cast("int").alias("prediction"))


PURCHASE_BY_TOP_K_SQL = f"""
WITH q AS (SELECT *, reviewerID || '-' || itemID AS pair_key FROM ({PURCHASE_PAIRS_SQL})),
     r AS (SELECT reviewerID, itemID FROM ({RECOMMEND_ITEMS_SQL})),
     e AS (SELECT reviewerID, itemID FROM train_reviews WHERE reviewHash IS DISTINCT FROM 'R0'),
     p AS (SELECT itemID FROM e GROUP BY itemID ORDER BY count(DISTINCT reviewerID) DESC, itemID LIMIT 50)
SELECT seq, pair_key, coalesce((reviewerID, itemID) IN (SELECT (reviewerID, itemID) FROM r)
       OR (reviewerID NOT IN (SELECT reviewerID FROM e) AND itemID IN (SELECT itemID FROM p)), false)::INT AS prediction FROM q
"""


def purchase_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for items in the top fifth by review count with at least five reviews."""
    pct = stats.item_percentiles(stats.item_stats(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)))
    pairs = _purchase_pairs(spark, data_dir)
    hit = (F.col("count_pct") >= 0.8) & (F.col("n_ratings") >= 5)
    return pairs.join(pct.select(ITEM, "count_pct", "n_ratings"), ITEM, "left").select(
        "seq", "pair_key", F.coalesce(hit, F.lit(False)).cast("int").alias("prediction"))


PURCHASE_BY_PERCENTILE_SQL = f"""
WITH q AS (SELECT *, reviewerID || '-' || itemID AS pair_key FROM ({PURCHASE_PAIRS_SQL})),
     s AS (SELECT itemID, count(*) AS n FROM ({LATEST_REVIEWS_SQL}) GROUP BY itemID),
     p AS (SELECT itemID, n, ((rank() OVER (ORDER BY n)) - 1 + (count(*) OVER (PARTITION BY n) + 1) / 2.0) / count(*) OVER () AS pct FROM s)
SELECT seq, pair_key, coalesce(pct >= 0.8 AND n >= 5, false)::INT AS prediction FROM q LEFT JOIN p USING (itemID)
"""


def purchase_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the backoff rating prediction reaches 3.5."""
    pairs = query_pairs(spark, data_dir, "purchase_queries")
    scored = ratings.backoff_predictions(pairs, latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))
    return scored.select("seq", F.col("prediction").alias("score"), (F.col("prediction") >= 3.5).cast("int").alias("prediction"))


PURCHASE_BY_RATING_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}), q AS ({PURCHASE_PAIRS_SQL}),
     p AS (SELECT reviewerID, itemID, avg(rating) AS pm FROM l GROUP BY ALL),
     u AS (SELECT reviewerID, avg(rating) AS um FROM l GROUP BY ALL),
     i AS (SELECT itemID, avg(rating) AS im FROM l GROUP BY ALL),
     s AS (SELECT seq, coalesce(pm, um, im, (SELECT avg(rating) FROM l)) AS score
           FROM q LEFT JOIN p USING (reviewerID, itemID) LEFT JOIN u USING (reviewerID) LEFT JOIN i USING (itemID))
SELECT seq, score, (score >= 3.5)::INT AS prediction FROM s
"""


def _volume_items(reviews: DataFrame) -> DataFrame:
    """The items that, taken by falling review count, cover the first half of all reviews."""
    counts = reviews.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    cum = with_running_sum(counts, [F.col("_n").desc(), F.col(ITEM)], "_n", "_cum")
    return cum.filter((F.col("_cum") - F.col("_n")) < 0.5 * total).select(ITEM)


def purchase_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for items that, taken by falling review count, cover the first half of all reviews."""
    top = _volume_items(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)).withColumn("_top", F.lit(1))
    pairs = _purchase_pairs(spark, data_dir)
    return pairs.join(top, ITEM, "left").select("seq", "pair_key", F.coalesce("_top", F.lit(0)).cast("int").alias("prediction"))


PURCHASE_BY_VOLUME_SQL = f"""
WITH q AS (SELECT *, reviewerID || '-' || itemID AS pair_key FROM ({PURCHASE_PAIRS_SQL})),
     c AS (SELECT itemID, count(*) AS n FROM ({LATEST_REVIEWS_SQL}) GROUP BY itemID),
     t AS (SELECT itemID, sum(n) OVER (ORDER BY n DESC, itemID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
                  sum(n) OVER () AS total FROM c)
SELECT seq, pair_key, coalesce(coalesce(before, 0) < 0.5 * total, false)::INT AS prediction FROM q LEFT JOIN t USING (itemID)
"""


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at 1, 5 and 10 of the popularity and cosine recommenders, fitted
    on an 80% seeded split and judged on the held-out 20%."""
    split = splits.holdout_split(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), 0.2, shuffle=True, seed=1).cache()
    train = split.filter(F.col("split") == "train")
    held = split.filter(F.col("split") == "holdout").select(USER, ITEM)
    users = held.select(USER).distinct()
    pop = rec.popularity_recommender(train, users, 10).withColumn("model", F.lit("popularity"))
    cos = rec.recommend(train, rec.item_cosine(train), users, 10).withColumn("model", F.lit("item_cosine"))
    recs = pop.select("model", USER, ITEM, "pos").unionByName(cos.select("model", USER, ITEM, "pos"))
    return precision_recall_at(recs, held, ["popularity", "item_cosine"], (1, 5, 10))


def balanced_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out purchased pairs plus one never-reviewed item per pair, labelled 1 and 0."""
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    codes = features.codes_for(features.factorize(reviews), ITEM, "code")
    return splits.balanced_pairs(reviews, codes)


# ---------------------------------------------------------------- lookups on query pairs

def known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.known_pairs(query_pairs(spark, data_dir), all_reviews(spark, data_dir))
    return out.select("seq", "user_seen", "item_seen", "part")


KNOWN_PAIRS_SQL = f"""
WITH q AS ({RATING_PAIRS_SQL}), r AS (SELECT * FROM train_reviews WHERE reviewHash IS DISTINCT FROM 'R0')
SELECT seq, reviewerID IN (SELECT reviewerID FROM r) AS user_seen, itemID IN (SELECT itemID FROM r) AS item_seen,
       CASE WHEN reviewerID IN (SELECT reviewerID FROM r) AND itemID IN (SELECT itemID FROM r) THEN 'warm' ELSE 'cold' END AS part
FROM q
"""


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.factorize(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


def attach_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.attach_codes(query_pairs(spark, data_dir), _codes(spark, data_dir))
    return out.select("seq", USER, ITEM, "uid_raw", "pid_raw", "uid", "pid")


def backfill_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.attach_codes(query_pairs(spark, data_dir), _codes(spark, data_dir))
    return out.select("seq", F.col("uid_raw").alias("uid"), F.col("pid_raw").alias("pid"),
                      F.col("uid").alias("uid_filled"), F.col("pid").alias("pid_filled"))


CODES_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}),
     uc AS (SELECT reviewerID, row_number() OVER (ORDER BY min(seq), reviewerID) - 1 AS uid FROM l GROUP BY reviewerID),
     ic AS (SELECT itemID, row_number() OVER (ORDER BY min(seq), itemID) - 1 AS pid FROM l GROUP BY itemID),
     q AS (SELECT seq, reviewerID, itemID, uid, pid FROM ({RATING_PAIRS_SQL}) LEFT JOIN uc USING (reviewerID) LEFT JOIN ic USING (itemID))
SELECT seq, reviewerID, itemID, uid AS uid_raw, pid AS pid_raw,
       coalesce(uid, first(uid IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS uid,
       coalesce(pid, first(pid IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS pid
FROM q
"""
ATTACH_CODES_SQL = CODES_SQL
BACKFILL_CODES_SQL = f"SELECT seq, uid_raw AS uid, pid_raw AS pid, uid AS uid_filled, pid AS pid_filled FROM ({CODES_SQL})"


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating query gets the mean training rating of its exact pair, else the global mean."""
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    scores = reviews.groupBy(USER, ITEM).agg(F.avg("rating").alias("score"))
    default = reviews.agg(F.avg("rating")).first()[0]
    out = features.attach_predictions(query_pairs(spark, data_dir), scores, default=default)
    return out.select("seq", USER, ITEM, "prediction", "matched")


ATTACH_PREDICTIONS_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}), s AS (SELECT reviewerID, itemID, avg(rating) AS score FROM l GROUP BY ALL)
SELECT seq, reviewerID, itemID, coalesce(score, (SELECT avg(rating) FROM l)) AS prediction, score IS NOT NULL AS matched
FROM ({RATING_PAIRS_SQL}) LEFT JOIN s USING (reviewerID, itemID)
"""


def task_view(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    coded = features.add_codes(reviews, features.factorize(reviews), {USER: "uid", ITEM: "pid"})
    return features.task_view(coded, "rating")


TASK_VIEW_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}),
     uc AS (SELECT reviewerID, row_number() OVER (ORDER BY min(seq), reviewerID) - 1 AS uid FROM l GROUP BY reviewerID),
     ic AS (SELECT itemID, row_number() OVER (ORDER BY min(seq), itemID) - 1 AS pid FROM l GROUP BY itemID)
SELECT reviewHash, reviewerID, unixReviewTime, itemID, rating, uid, pid FROM l JOIN uc USING (reviewerID) JOIN ic USING (itemID)
"""


def _coded_prepared(spark: SparkSession, data_dir: str):
    prepared = cleaning.drop_placeholder(cleaning.prepare_reviews(train_reviews(spark, data_dir)))
    codes = features.factorize(prepared)
    sizes = features.field_sizes(codes)
    coded = features.add_codes(prepared, codes, {USER: "uid", ITEM: "pid"})
    return coded, sizes


def field_features(spark: SparkSession, data_dir: str) -> DataFrame:
    coded, sizes = _coded_prepared(spark, data_dir)
    fields = [("uid", sizes.get(USER, 0)), ("pid", sizes.get(ITEM, 0)), ("categoryID", 5), ("qid", 10)]
    return features.field_features(coded, fields).select("reviewHash", "features", F.col("rating").alias("label"))


FIELD_FEATURES_SQL = f"""
WITH t AS ({TASK_VIEW_SQL}), n AS (SELECT max(uid) + 1 AS nu, max(pid) + 1 AS np FROM t)
SELECT reviewHash, [uid, nu + pid, nu + np + categoryID, nu + np + 5 + qid]::BIGINT[] AS features, t.rating AS label
FROM t JOIN (SELECT reviewHash, categoryID, qid FROM ({PREPARE_REVIEWS_SQL})) USING (reviewHash), n
"""


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)
    codes = features.factorize(reviews)
    sizes = features.field_sizes(codes)
    coded = features.add_codes(reviews, codes, {USER: "uid", ITEM: "pid"})
    out = features.one_hot_active(coded, sizes.get(USER, 0))
    return out.select("reviewHash", "active", F.lit(sizes.get(USER, 0) + sizes.get(ITEM, 0)).alias("size"),
                      F.col("rating").alias("label"))


ONE_HOT_FEATURES_SQL = f"""
WITH t AS ({TASK_VIEW_SQL}), n AS (SELECT max(uid) + 1 AS nu, max(pid) + 1 AS np FROM t)
SELECT reviewHash, [uid::INT, (pid + (SELECT nu FROM n))::INT] AS active,
       ((SELECT nu FROM n) + (SELECT np FROM n))::INT AS size, rating AS label FROM t
"""


def rating_task_dataset() -> "TaskDataset":
    """The rating task as a ``TaskDataset``: deduplicated reviews with training codes, features
    [uid, n_users + pid] and the star rating as label; query pairs resolve to the same codes
    (NULL for an unseen side)."""
    from reviewlab.operators.dataset import TaskDataset

    def preprocess(df: DataFrame) -> DataFrame:
        latest = cleaning.latest_reviews(df, columns=INTERACTION_COLUMNS)
        codes = features.factorize(latest)
        n_users = features.field_sizes(codes).get(USER, 0)
        coded = features.add_codes(latest, codes, {USER: "uid", ITEM: "pid"})
        return coded.withColumn("_n_users", F.lit(n_users).cast("long"))

    def feats(df: DataFrame):
        return F.array(F.col("uid"), F.col("pid") + F.col("_n_users"))

    def resolve(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
        users = prepared.select(USER, "uid", "_n_users").distinct()
        items = prepared.select(ITEM, "pid").distinct()
        n_users = users.select("_n_users").first()
        out = pairs.join(users.drop("_n_users"), USER, "left").join(items, ITEM, "left")
        return out.withColumn("_n_users", F.lit(n_users[0] if n_users else 0).cast("long"))

    return TaskDataset(features=feats, label=lambda df: F.col("rating"), preprocess=preprocess, resolve=resolve)


def task_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-task rows (reviewHash, features, label) built through the extension surface."""
    return rating_task_dataset().build(train_reviews(spark, data_dir))


TASK_DATASET_SQL = f"""
WITH t AS ({TASK_VIEW_SQL}), n AS (SELECT max(uid) + 1 AS nu FROM t)
SELECT reviewHash, [uid, pid + (SELECT nu FROM n)] AS features, rating AS label FROM t
"""


def item_pearson_heavy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson neighbours of the items of ``heavy_reviews``, where one reviewer holds a third of the ratings."""
    return rec.item_pearson_with_dominant_reviewer(read_table(spark, data_dir, "heavy_reviews"))


def compare_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy of four purchase rules when half of the pairs are real purchases, on each user's last
    review: the user's 50 recommendations, popular items by percentile or by volume, and well-rated items."""
    split = splits.leave_last_out(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)).cache()
    train, held = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "validation")
    percentiles = stats.item_percentiles(stats.item_stats(train)).filter((F.col("count_pct") >= 0.8) & (F.col("n_ratings") >= 5))
    rated = ratings.ItemMeanModel.fit(train).transform(split.select(ITEM).distinct()).filter(F.col("prediction") >= 4)
    none = spark.createDataFrame([(rule, None) for rule in ("percentile", "volume", "rating")], "rule string, itemID string")
    items = none
    for rule, found in (("percentile", percentiles), ("volume", _volume_items(train)), ("rating", rated)):
        items = items.unionByName(found.select(F.lit(rule).alias("rule"), ITEM))
    lists = rec.recommend(train, rec.item_cosine(train), held, 50).select(F.lit("top_k").alias("rule"), USER, ITEM)
    lists = lists.unionByName(spark.createDataFrame([("top_k", None, None)], lists.schema))
    return purchase_rule_accuracy(train, held, cut_lineage(items), cut_lineage(lists))
