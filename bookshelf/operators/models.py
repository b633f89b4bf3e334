"""Text models trained and applied with Spark ML: review scores and book genres.

Both hash their terms into a fixed-size feature space, so memory does not grow
with the vocabulary, and both train with distributed optimisers over the
training rows. Held-out rows are chosen by a rule on ``book_id`` so the split
is the same on every run.

Both are multinomial naive Bayes models, trained in one pass over the rows.
Scores are predicted as a class: each score is rounded to the nearest half
point, the model gives a probability per class, and the prediction is the
median of that distribution, which is what minimises the absolute error.
Genres come from the words and word pairs of the title and summary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookshelf.functions.text import genre_key

# The genre names a book can be given, as written in the catalogue.
GENRES = ("Fantasy", "Science Fiction", "Mystery", "Romance", "Horror", "Historical Fiction",
          "Biography", "Poetry", "Thriller", "Young Adult", "Non-fiction", "Classics",
          "Graphic Novel", "Self-help")

HOLD_OUT_MODULUS = 10
# Hashed feature space sizes: large enough for the review and summary vocabularies,
# small enough that a model of per-class term weights stays a few megabytes.
SCORE_FEATURES = 1 << 15
GENRE_FEATURES = 1 << 16
LOW_SCORE, HIGH_SCORE = 1.0, 5.0
# Score classes are half points from LOW_SCORE to HIGH_SCORE: 1.0, 1.5, ..., 5.0.
STEPS_PER_POINT = 2
WORD_PATTERN = r"[^\p{L}\p{N}']+"


def _tokens(input_col: str, output_col: str) -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=WORD_PATTERN, toLowercase=True)


def _held_out(book_id):
    return book_id.isNotNull() & (F.pmod(book_id, F.lit(HOLD_OUT_MODULUS)) == 0)


def _median_class(probability: str):
    """Index of the first class whose cumulative probability reaches one half."""
    probs = vector_to_array(F.col(probability))
    cumulative = F.transform(probs, lambda _, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0),
                                                             lambda acc, p: acc + p))
    return F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True) - 1


def review_score_model(reviews: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Predicted score, within 1..5, for every distinct text of the held-out reviews.

    Training rows are the labelled reviews (text present, score within 1..5) whose
    book id is not held out; the text is the only feature.
    """
    score = F.col("review_score")
    labelled = reviews.where(F.col("review_text").isNotNull() & score.isNotNull()
                             & (score >= LOW_SCORE) & (score <= HIGH_SCORE))
    step = F.round((score - F.lit(LOW_SCORE)) * STEPS_PER_POINT).cast("double")
    train = labelled.where(~_held_out(F.col("book_id"))).select("review_text", step.alias("step"))
    # The model numbers its classes without gaps, so a half point that no review has takes no number.
    steps = sorted(r.step for r in train.select("step").distinct().collect())
    if not steps:
        return labelled.limit(0).select("review_text", F.lit(LOW_SCORE).alias("predicted_score"))
    classes = F.array(*[F.lit(s) for s in steps])
    train = train.withColumn("label", (F.array_position(classes, F.col("step")) - 1).cast("double"))
    test = labelled.where(_held_out(F.col("book_id"))).select("review_text").distinct()
    model = Pipeline(stages=[
        _tokens("review_text", "tokens"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=SCORE_FEATURES, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]).fit(train)
    predicted = model.transform(test)
    value = F.lit(LOW_SCORE) + F.element_at(
        classes, (_median_class("probability") + 1).cast("int")) / F.lit(float(STEPS_PER_POINT))
    clipped = F.least(F.lit(HIGH_SCORE), F.greatest(F.lit(LOW_SCORE), value))
    return predicted.select("review_text", clipped.alias("predicted_score"))


def genre_classifier(books: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Predicted genre for held-out books and books with no genre, from title and summary."""
    names = books.sparkSession.createDataFrame([(g.lower(), g) for g in GENRES], "_key string, label_name string")
    keyed = books.select("book_id", genre_key(F.col("genre")).alias("_key"),
                         F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit("")))
                          .alias("text"))
    labelled = keyed.join(F.broadcast(names), "_key", "left")
    train = labelled.where(F.col("label_name").isNotNull() & ~_held_out(F.col("book_id")))
    targets = labelled.where(_held_out(F.col("book_id")) | F.col("_key").isNull())
    model = Pipeline(stages=[
        StringIndexer(inputCol="label_name", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        _tokens("text", "words"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=GENRE_FEATURES, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]).fit(train)
    labels = model.stages[0].labels
    mapping = F.array(*[F.lit(name) for name in labels])
    predicted = model.transform(targets)
    return predicted.select("book_id", F.element_at(mapping, F.col("prediction").cast("int") + 1)
                            .alias("predicted_genre"))
