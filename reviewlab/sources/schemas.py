"""Explicit schemas of the input tables; readers never infer types."""

from pyspark.sql import types as T

HELPFUL = T.StructType([
    T.StructField("nHelpful", T.LongType()),
    T.StructField("outOf", T.LongType()),
])
CATEGORIES = T.ArrayType(T.ArrayType(T.StringType()))

TRAIN_REVIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("reviewHash", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("itemID", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("helpful", HELPFUL),
    T.StructField("categories", CATEGORIES),
    T.StructField("categoryID", T.IntegerType()),
])

UNLABELLED_REVIEWS = T.StructType(
    [f for f in TRAIN_REVIEWS.fields if f.name not in ("itemID", "categories", "categoryID")]
)

REVIEW_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

QUERY_PAIRS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("prediction", T.StringType()),
])

TWEETS = T.StructType([
    T.StructField("UserName", T.LongType()),
    T.StructField("ScreenName", T.LongType()),
    T.StructField("Location", T.StringType()),
    T.StructField("TweetAt", T.StringType()),
    T.StructField("OriginalTweet", T.StringType()),
    T.StructField("Sentiment", T.StringType()),
    T.StructField("dataset", T.StringType()),
])

SUBWORD_VOCAB = T.StructType([
    T.StructField("piece_id", T.IntegerType()),
    T.StructField("piece", T.StringType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("param_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

BATCH_LOSSES = T.StructType([
    T.StructField("loss_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("batch_rows", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "train_reviews": TRAIN_REVIEWS,
    "unlabelled_reviews": UNLABELLED_REVIEWS,
    "review_lines": REVIEW_LINES,
    "rating_queries": QUERY_PAIRS,
    "purchase_queries": QUERY_PAIRS,
    "tweets": TWEETS,
    "opinion_tweets": TWEETS,
    "subword_vocab": SUBWORD_VOCAB,
    "model_params": MODEL_PARAMS,
    "batch_losses": BATCH_LOSSES,
    "embeddings": EMBEDDINGS,
    "text_vectors": EMBEDDINGS,
}
