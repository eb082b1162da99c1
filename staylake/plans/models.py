"""Learned models on the cleaned warehouse, with Spark ML pipelines.

Training and scoring run as distributed Spark ML stages (random forests,
logistic regression, k-means); features are assembled with built-in
transformers, never in Python.  The held-out set is every listing whose id is
a multiple of 5 for the price model, so no listing is in both training and
scoring data; the booking model forecasts later nights from earlier ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import date_of_key, parse_money
from staylake.plans.warehouse import Warehouse, materialize, warehouse_query
from staylake.session import new_run_dir

PRICE_CATEGORIES = ("room_type", "property_type", "bed_type", "neighbourhood_group_cleansed",
                    "neighbourhood_cleansed")
PRICE_NUMBERS = ("accommodates", "bathrooms", "bedrooms", "beds", "minimum_nights", "maximum_nights",
                 "number_of_reviews", "review_scores_rating", "reviews_per_month", "latitude", "longitude")


def held_out(id_col: str = "id"):
    """Listings scored, not trained on: ids that are multiples of 5."""
    return F.col(id_col) % 5 == 0


def price_pipeline(seed: int = 7) -> Pipeline:
    """Category indexing, feature assembly and a random forest on log price.

    The forest's trees grow level by level in parallel, one distributed pass
    per level, unlike boosting's one pass per tree.
    """
    indexed = [f"{c}_ix" for c in PRICE_CATEGORIES]
    indexer = StringIndexer(inputCols=list(PRICE_CATEGORIES), outputCols=indexed, handleInvalid="keep")
    # Each category becomes the mean price of its listings, smoothed where they are few,
    # so any number of neighbourhoods fits.
    encoder = TargetEncoder(inputCols=indexed, outputCols=[f"{c}_mean" for c in PRICE_CATEGORIES],
                            labelCol="log_price", targetType="continuous", smoothing=10.0, handleInvalid="keep")
    # The encoded columns still carry their categories' metadata; a sum is a plain number.
    numbers = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"{c}_mean + 0.0D AS {c}_level" for c in PRICE_CATEGORIES) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}_level" for c in PRICE_CATEGORIES] + list(PRICE_NUMBERS),
                                outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol="log_price", numTrees=200, maxDepth=6,
                                   maxBins=128, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[indexer, encoder, numbers, assembler, forest])


def priced_listings(wh: Warehouse) -> DataFrame:
    """Clean listings whose raw advertised price parsed, with the training label."""
    parsed = wh.raw.listings.where(parse_money("price").isNotNull()).select("id")
    return (wh.clean_listings.join(parsed, "id", "left_semi").where("price >= 0")
            .fillna(0, subset=list(PRICE_NUMBERS))  # a column without any value has no median to fill it
            .withColumn("log_price", F.log1p(F.col("price").cast("double"))))


def train_price_model(train: DataFrame, path: str) -> None:
    """Fit the price pipeline and save it to ``path``."""
    price_pipeline().fit(train).write().overwrite().save(path)


def score_price_model(path: str, listings: DataFrame) -> DataFrame:
    """Score ``listings`` with the saved model at ``path``."""
    model = PipelineModel.load(path)
    scored = model.transform(listings)
    return scored.select(F.col("id").alias("listing_id"), F.col("price").alias("actual_price"),
                         F.expm1(F.col("prediction")).alias("predicted_price"))


@warehouse_query
def listing_price_model(wh: Warehouse) -> DataFrame:
    """Predict advertised prices from listing attributes; score held-out listings with the saved model."""
    data = priced_listings(wh)
    path = new_run_dir(data.sparkSession, "listing-price-model")
    train_price_model(data.where(~held_out()), path)
    return score_price_model(path, data.where(held_out()))


def night_at(wh: Warehouse, share: float):
    """The night that is ``share`` of the way through the date dimension's span."""
    span = wh.dim_date.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    return span.a + (span.b - span.a) * share


@warehouse_query
def booking_propensity_model(wh: Warehouse) -> DataFrame:
    """Probability that a listing night is booked, from listing and date attributes.

    A forecast: logistic regression trained on the nights before a cutoff
    (three quarters into the calendar) and scored on the nights after it.  One of a
    listing's attributes is its booked share in the time before: for training, the
    first half of the nights before the cutoff, which are not trained on.  The
    night's own price is not used, since booked nights mostly lack one.  The
    result compares estimated and predicted occupancy per listing and month of
    the scored period.
    """
    first_half, cutoff = F.lit(night_at(wh, 0.375)), F.lit(night_at(wh, 0.75))
    attrs = wh.listing_attributes.select(
        "listing_id", "room_type", "neighbourhood_group_cleansed", "accommodates", "bedrooms",
        F.col("price").cast("double").alias("listing_price"),
        F.col("review_scores_rating").cast("double").alias("rating"), "minimum_nights", "actual_review_count")
    nights = (wh.fact.where(F.col("date_id").isNotNull())
              .select("listing_id", date_of_key("date_id").alias("date"),
                      F.col("booked_flag").cast("double").alias("label"))
              .join(attrs, "listing_id"))
    past, scored = nights.where(F.col("date") < cutoff), nights.where(F.col("date") >= cutoff)
    train = past.where(F.col("date") >= first_half)
    overall = past.agg(F.avg("label").alias("_all"))
    cells = ["listing_id", "year", "month", "weekday"]

    def by_cell(df: DataFrame, before: DataFrame) -> DataFrame:
        # Every feature is constant within (listing, month, weekday): nights are
        # reduced to booked and total counts per cell, so the model trains on
        # listing-sized input with weights instead of fact-sized input.
        per = df.groupBy("listing_id", F.year("date").alias("year"), F.month("date").alias("month"),
                         (F.weekday("date") + 1).alias("weekday")).agg(
            F.sum("label").alias("_booked"), F.count(F.lit(1)).alias("_n"))
        history = before.groupBy("listing_id").agg(F.avg("label").alias("past_rate"))
        return (per.join(attrs, "listing_id").join(history, "listing_id", "left")
                .crossJoin(F.broadcast(overall))
                .withColumn("past_booked", F.coalesce("past_rate", "_all")))

    weighted = by_cell(train, past.where(F.col("date") < first_half)).select("*", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("_booked").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("_n") - F.col("_booked")).cast("double").alias("weight")),
    )).alias("lw")).select("*", "lw.label", "lw.weight").where(F.col("weight") > 0)
    # Listing-sized and read by every fitting pass: computed once.
    weighted = materialize(weighted)

    cats = ["room_type", "neighbourhood_group_cleansed"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats] + ["month", "weekday"],
                                outputCols=[f"{c}_oh" for c in cats] + ["month_oh", "weekday_oh"],
                                handleInvalid="keep"))
    numbers = ["past_booked", "accommodates", "bedrooms", "listing_price", "rating", "minimum_nights",
               "actual_review_count"]
    stages.append(VectorAssembler(inputCols=numbers, outputCol="_num", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_num", outputCol="_num_s"))
    stages.append(VectorAssembler(inputCols=["_num_s", *[f"{c}_oh" for c in cats], "month_oh", "weekday_oh"],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                     maxIter=30, regParam=0.001))
    model = Pipeline(stages=stages).fit(weighted)
    predicted = model.transform(materialize(by_cell(scored, past))).withColumn("_p", vector_to_array("probability")[1])
    g = predicted.groupBy("listing_id", "year", "month").agg(
        F.sum("_n").alias("nights"), F.sum("_booked").alias("_booked"),
        F.sum(F.col("_p") * F.col("_n")).alias("_pn"), F.first("_all").alias("training_booking_rate"))
    return g.select(*cells[:3], "nights", (F.col("_booked") / F.col("nights")).alias("booking_rate"),
                    (F.col("_pn") / F.col("nights")).alias("predicted_booking_rate"), "training_booking_rate")


@warehouse_query
def listing_location_clusters(wh: Warehouse, k: int = 8) -> DataFrame:
    """Map regions: k-means clusters of listing coordinates, independent of neighbourhood names.

    Listings without coordinates appear without a cluster.
    """
    points = wh.raw.listings.select(F.col("id").alias("listing_id"), "latitude", "longitude")
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features", handleInvalid="skip") \
        .transform(points)
    model = KMeans(k=k, seed=11, featuresCol="features", predictionCol="cluster_id").fit(assembled)
    labelled = model.transform(assembled)
    centers = labelled.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_latitude double, center_longitude double")
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    unplaced = points.where("latitude is null or longitude is null")
    return (labelled.select("listing_id", "latitude", "longitude", "cluster_id")
            .join(F.broadcast(centers), "cluster_id").join(sizes, "cluster_id")
            .unionByName(unplaced, allowMissingColumns=True)
            .select("listing_id", "latitude", "longitude", "cluster_id", "center_latitude",
                    "center_longitude", "cluster_size"))
