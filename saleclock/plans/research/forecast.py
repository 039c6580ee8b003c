"""Predict the probability of a first discount within 90 days when a game's cohort is too small.

A ridge logistic regression is trained on older releases, with newer ones held out as a test set. It
uses only the attributes available as dashboard filters. Features are hashed tokens, so the model
needs no vocabulary and handles missing values and unseen tags.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, format_string, lit, when

from saleclock.functions.buckets import REVIEW_TIERS
from saleclock.functions.times import utc_month
from saleclock.operators.reshape import repartition_for_training
from saleclock.plans.dashboard.cohorts import read_eligible_games
from saleclock.scratch import materialize

FIRST_TEST_YEAR = 2023
NUM_FEATURES = 2**14
# The L2 penalty equals a Gaussian prior with this variance on each weight, so regularization
# weakens as the training set grows.
PRIOR_VARIANCE = 0.1

PRICE_THRESHOLDS = (3, 5, 10, 15, 20, 30, 40, 60)
SCORE_THRESHOLDS = REVIEW_TIERS.edges[1:-1]


def build_feature_tokens(first_test_year: int) -> Column:
    """Encode tags and attributes as tokens. Numeric features emit one per threshold exceeded."""

    def encode_thresholds(column: str, thresholds) -> list[str]:
        token_exprs = [
            f"if({column} > {threshold}, '{column}>{threshold}', NULL)"
            for threshold in thresholds
        ]
        return [*token_exprs, f"if({column} IS NULL, '{column}=unknown', NULL)"]

    feature_exprs = [
        *encode_thresholds("release_price_usd", PRICE_THRESHOLDS),
        *encode_thresholds("steam_review_score", SCORE_THRESHOLDS),
        *encode_thresholds(
            "release_year", range(first_test_year - 12, first_test_year - 1)
        ),
        "concat('early_access=', coalesce(string(early_access), 'unknown'))",
    ]
    return concat(
        expr("transform(tags, tag -> concat('tag=', tag))"),
        expr(f"array_compact(array({', '.join(feature_exprs)}))"),
        array(format_string("month=%d", utc_month("reported_release_date"))),
    )


def forecast_early_discounts(
    games: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return each eligible game's `data_split`, label (if known) and predicted probability."""
    label = col("discounted_within_90_days")
    data_split = (
        when(label.isNull(), "unlabeled")
        .when(col("release_year") < first_test_year, "train")
        .otherwise("test")
    )
    examples = materialize(
        games.select(
            "game_id",
            data_split.alias("data_split"),
            label.alias("label"),
            build_feature_tokens(first_test_year).alias("tokens"),
        )
    )
    train = examples.where("data_split = 'train'").withColumn(
        "target", expr("double(label)")
    )
    train_count, positive_rate = train.selectExpr(
        "count(*)", "coalesce(avg(target), 0.5)"
    ).first()
    if train_count == 0 or positive_rate in (0, 1):
        return examples.drop("tokens").withColumn("probability", lit(positive_rate))

    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    reg_param = 1 / (PRIOR_VARIANCE * train_count)
    classifier = LogisticRegression(
        labelCol="target", regParam=reg_param, standardization=False
    )
    model = Pipeline(stages=[hashing_tf, classifier]).fit(
        repartition_for_training(train, train_count, "game_id")
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(examples).select(
        "game_id", "data_split", "label", probability
    )


def early_discount_classifier(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Predict each eligible game's probability of a first discount within 90 days."""
    return forecast_early_discounts(read_eligible_games(spark, data_dir, published_dir))
