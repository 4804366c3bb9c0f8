"""Main enzyme class of a protein from its domains, by naive Bayes on counts.

The model is the number of annotated records of each class, in all and per
domain.  Leaving a record out means taking one off its own counts, so every
annotated record is judged by exactly the model trained on all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = range(1, 8)
#: Records of a class that each domain is given beforehand, and the number of domains that share them.
PRIOR, PRIOR_DOMAINS = 0.1, 50


def main_class(ec_number: Column) -> Column:
    """The number before the first point of an EC number, if it is 1 to 7, else null."""
    return F.regexp_extract(F.coalesce(ec_number, F.lit("")), r"\A\s*([1-7])\s*\.", 1).try_cast("int")


def train(records: DataFrame) -> DataFrame:
    """Annotated records per domain and class: ``domain, class_1`` to ``class_7``; the null domain counts all.

    ``records`` holds ``domains``, distinct and never null in themselves, and ``ec_number``.
    """
    labelled = records.select("domains", main_class(F.col("ec_number")).alias("true_class")).where("true_class is not null")
    everywhere = F.concat(F.array(F.lit(None).cast("string")), F.col("domains"))
    return labelled.select("true_class", F.explode(everywhere).alias("domain")).groupBy("domain").agg(
        *[F.count_if(F.col("true_class") == k).alias(f"class_{k}") for k in CLASSES]
    )


def predict(records: DataFrame, model: DataFrame) -> DataFrame:
    """Class of every record: ``entry, true_class, predicted_class, probability``.

    ``records`` are those the model was trained on, annotated or not, with unique
    ``entry``.  Ties go to the smaller class.  Seven totals reach the Spark driver.
    """
    row = model.where("domain is null").first()
    totals = {k: row[f"class_{k}"] if row else 0 for k in CLASSES}
    rows = records.select("entry", main_class(F.col("ec_number")).alias("true_class"), F.explode_outer("domains").alias("domain"))

    def others(k: int, count: Column) -> Column:
        """The count of class ``k`` without the record itself."""
        return count - F.when(F.col("true_class") == k, 1).otherwise(0)

    def evidence(k: int) -> Column:
        here = others(k, F.coalesce(f"class_{k}", F.lit(0))) + PRIOR
        return F.when(F.col("domain").isNotNull(), F.log(here / (others(k, F.lit(totals[k])) + PRIOR * PRIOR_DOMAINS)))

    summed = rows.join(model.where("domain is not null"), "domain", "left").groupBy("entry", "true_class").agg(
        *[F.coalesce(F.sum(evidence(k)), F.lit(0.0)).alias(f"sum_{k}") for k in CLASSES]
    )
    # Rounded, so the order of summation never decides a tie.
    scores = [F.round(F.col(f"sum_{k}") + F.log(others(k, F.lit(totals[k])) + 1), 9) for k in CLASSES]
    scored = summed.select("entry", "true_class", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    weight = F.aggregate("scores", F.lit(0.0), lambda total, score: total + F.exp(score - F.col("best")))
    return scored.select(
        "entry", "true_class", F.array_position("scores", F.col("best")).cast("int").alias("predicted_class"), (1 / weight).alias("probability")
    )


def accuracy_per_class(predictions: DataFrame) -> DataFrame:
    """How many annotated records of each class are predicted rightly: ``true_class, records, correct, accuracy``."""
    right = F.count_if(F.col("true_class") == F.col("predicted_class"))
    return predictions.where("true_class is not null").groupBy("true_class").agg(
        F.count(F.lit(1)).alias("records"), right.alias("correct"), (right / F.count(F.lit(1))).alias("accuracy")
    )
