"""Passenger manifest jobs: cleaning and derived labels, title recoding,
category indexing, a reproducible split and survival classifiers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import (
    extract_title,
    family_size,
    fill_blank,
    recode,
    rule_label,
    size_band,
)
from fieldwork.operators.ml import (
    accuracy,
    feature_importances,
    fit_pipeline,
    forest_classifier,
    logistic_classifier,
    split_roles,
)
from fieldwork.session import job_folder
from fieldwork.sources.tables import read_table

CATEGORICAL = ["Pclass_text", "Sex", "parent", "fsize_band", "title"]
TRAIN_SHARE = 0.75


def mean_age(passengers: DataFrame) -> float | None:
    """Mean of the non-NULL, non-NaN ages: one aggregated number."""
    age = F.col("Age")
    return passengers.agg(F.avg(F.when(~F.isnan(age), age))).first()[0]


def derive_features(passengers: DataFrame, age_mean: float | None) -> DataFrame:
    """Port, imputed age, title, child/mother/parent labels, family size and band."""
    age = F.col("Age")
    filled = F.when(age.isNull() | F.isnan(age), F.lit(age_mean).cast("double")).otherwise(age)
    out = passengers.select(
        "PassengerId", "Survived", "Pclass", "Sex", "Age", "Parch", "SibSp",
        fill_blank("Embarked", "C").alias("embarked"),
        filled.alias("age_filled"),
        recode(extract_title("Name")).alias("title"),
    )
    return out.select(
        "PassengerId", "Survived", "Pclass", "Sex", "embarked", "age_filled", "title",
        rule_label(F.col("age_filled") < 18, "Child", "Adult").alias("child"),
        rule_label((F.col("Sex") == "female") & (F.col("age_filled") > 18) & (F.col("Parch") > 0),
                   "Mother", "Non-Mother").alias("mother"),
        rule_label((F.col("Parch") > 0) & (F.col("Age") > 18), "A_Parent", "Non-Parent").alias("parent"),
        family_size(["SibSp", "Parch"]).alias("fsize"),
        size_band(["SibSp", "Parch"]).alias("fsize_band"),
    )


def clean_passengers(passengers: DataFrame) -> DataFrame:
    return derive_features(passengers, mean_age(passengers))


def passenger_features(spark: SparkSession, root: str) -> DataFrame:
    return clean_passengers(read_table(spark, root, "passengers"))


_TITLE_SQL = r"regexp_replace(regexp_replace(Name, '^.*, ', ''), '\..*$', '')"
_RECODE_SQL = """CASE WHEN t IN ('Dona', 'Lady', 'the Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
  'Jonkheer') THEN 'Rare Title' WHEN t IN ('Mlle', 'Ms') THEN 'Miss' WHEN t = 'Mme' THEN 'Mrs' ELSE t END"""

PASSENGER_FEATURES_SQL = f"""
WITH m AS (SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS mean_age FROM passengers),
p AS (SELECT *, {_TITLE_SQL} AS t,
        CASE WHEN Age IS NULL OR isnan(Age) THEN (SELECT mean_age FROM m) ELSE Age END AS age_filled
      FROM passengers)
SELECT PassengerId, Survived, Pclass, Sex, CASE WHEN Embarked = '' THEN 'C' ELSE Embarked END AS embarked,
  age_filled, {_RECODE_SQL} AS title,
  CASE WHEN age_filled < 18 THEN 'Child' ELSE 'Adult' END AS child,
  CASE WHEN Sex = 'female' AND age_filled > 18 AND Parch > 0 THEN 'Mother' ELSE 'Non-Mother' END AS mother,
  CASE WHEN Parch > 0 AND Age > 18 THEN 'A_Parent' ELSE 'Non-Parent' END AS parent,
  (SibSp + Parch + 1)::INT AS fsize,
  CASE WHEN SibSp + Parch + 1 = 1 THEN 'single' WHEN SibSp + Parch + 1 BETWEEN 2 AND 4 THEN 'medium'
       ELSE 'large' END AS fsize_band
FROM p
"""


def title_counts(passengers: DataFrame) -> DataFrame:
    raw = passengers.select(extract_title("Name").alias("raw_title"))
    return raw.groupBy("raw_title").agg(F.count(F.lit(1)).alias("n")).withColumn("recoded", recode(F.col("raw_title")))


def passenger_titles(spark: SparkSession, root: str) -> DataFrame:
    return title_counts(read_table(spark, root, "passengers"))


PASSENGER_TITLES_SQL = f"""
SELECT t AS raw_title, count(*) AS n, {_RECODE_SQL} AS recoded
FROM (SELECT {_TITLE_SQL} AS t FROM passengers) GROUP BY t
"""


def category_index(features: DataFrame) -> DataFrame:
    """Per categorical feature, values numbered by falling count, ties by value.

    Counts are aggregated before ranking, so each window partition holds one
    feature's distinct values only.
    """
    cols = {"Pclass": F.col("Pclass").cast("string"), "Sex": F.col("Sex"), "parent": F.col("parent"),
            "fsize_band": F.col("fsize_band"), "title": F.col("title")}
    pairs = features.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), v.alias("category")) for k, v in cols.items()])).alias("p")
    ).select("p.*").filter(F.col("category").isNotNull())
    counts = pairs.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("category"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def passenger_category_index(spark: SparkSession, root: str) -> DataFrame:
    return category_index(passenger_features(spark, root))


PASSENGER_CATEGORY_INDEX_SQL = f"""
WITH f AS ({PASSENGER_FEATURES_SQL}),
p AS (SELECT 'Pclass' AS feature, Pclass::VARCHAR AS category FROM f UNION ALL SELECT 'Sex', Sex FROM f
      UNION ALL SELECT 'parent', parent FROM f UNION ALL SELECT 'fsize_band', fsize_band FROM f
      UNION ALL SELECT 'title', title FROM f),
c AS (SELECT feature, category, count(*) AS n FROM p WHERE category IS NOT NULL GROUP BY ALL)
SELECT feature, category, n, (row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1)::INT AS idx
FROM c
"""


def split_passengers(passengers: DataFrame, seed: int = 42, train: float = TRAIN_SHARE) -> DataFrame:
    return split_roles(passengers.select("PassengerId"), ["PassengerId"], train, seed)


def passenger_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return split_passengers(read_table(spark, root, "passengers"))


def model_frame(passengers: DataFrame, seed: int = 42) -> DataFrame:
    """Features with the age mean taken from the training rows only, and roles."""
    tagged = split_roles(passengers, ["PassengerId"], TRAIN_SHARE, seed)
    age_mean = mean_age(tagged.filter(F.col("role") == "train"))
    feats = derive_features(tagged, age_mean).join(tagged.select("PassengerId", "role"), "PassengerId")
    return feats.withColumn("Pclass_text", F.col("Pclass").cast("string")).withColumn(
        "label", F.col("Survived").cast("double")
    )


def fit_survival(passengers: DataFrame, estimator, seed: int = 42):
    rows = model_frame(passengers, seed).checkpoint(eager=True)
    train = rows.filter(F.col("role") == "train")
    model = fit_pipeline(train, CATEGORICAL, ["age_filled"], estimator)
    return model, rows


def survival_accuracy(passengers: DataFrame, estimator, seed: int = 42) -> DataFrame:
    """Train and test accuracy of a survival classifier."""
    model, rows = fit_survival(passengers, estimator, seed)
    scored = model.transform(rows)
    return accuracy(scored, "Survived", "prediction", by=["role"]).select(
        F.col("role").alias("split"), "n_rows", "accuracy", "error"
    )


def survival_logistic_classifier(spark: SparkSession, root: str) -> DataFrame:
    return survival_accuracy(read_table(spark, root, "passengers"), logistic_classifier())


def survival_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    return survival_accuracy(read_table(spark, root, "passengers"), forest_classifier(seed=42))


def survival_probabilities(passengers: DataFrame, seed: int = 42) -> DataFrame:
    """Each passenger's outcome beside the probability of survival under both models."""
    logistic, rows = fit_survival(passengers, logistic_classifier(), seed)
    forest = fit_pipeline(rows.filter(F.col("role") == "train"), CATEGORICAL, ["age_filled"], forest_classifier(seed=seed))
    for name, model in (("logistic", logistic), ("forest", forest)):
        scored = model.transform(rows).withColumn(f"{name}_probability", vector_to_array("probability")[1])
        rows = scored.select(*rows.columns, f"{name}_probability")
    return rows.select(
        "PassengerId",
        F.col("role").alias("split"),
        "Survived",
        *[c for n in ("logistic", "forest") for c in (
            F.col(f"{n}_probability"), (F.col(f"{n}_probability") > 0.5).cast("int").alias(f"{n}_prediction"))],
    )


def passenger_survival_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return survival_probabilities(read_table(spark, root, "passengers"))


def survival_forest_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each encoded input of the survival forest; the fitted
    pipeline is saved beside the result."""
    model, _ = fit_survival(read_table(spark, root, "passengers"), forest_classifier(seed=42))
    model.write().overwrite().save(f"{job_folder(spark, 'survival_forest')}/model")
    names_fixed = feature_importances(model, spark)
    return names_fixed.withColumn(
        "feature", F.regexp_replace("feature", "^Pclass_text=", "Pclass=")
    )
