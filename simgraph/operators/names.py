"""Names that differ by one typing error, found by joining on what is left when a character is taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_variants(names: DataFrame) -> DataFrame:
    """Pairs of ``names`` (distinct ``name``, with its ``rows``) that one typing error turns into each other.

    The error is one character added, left out or replaced, or two neighbours
    swapped.  Two names that differ so share a remainder: the text left when one
    character is taken out, or for one of them the whole name.  Where the
    character stood in each then tells the kind of error, so remainders are all
    that is compared.  Only a few names can share one, whatever the table's size.
    Names whose digits differ are no variants, because numbers tell strains apart.

    Returns ``name, name_rows`` for the rarer of the two and ``likely_name,
    likely_rows`` for the other; of equally frequent ones the smaller is likely.
    """
    size = F.length("name")
    # Position 0 stands for the whole name.
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        i.alias("at"), F.when(i > 0, F.substring("name", i, F.lit(1))).otherwise("").alias("letter"),
        F.when(i > 0, F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))).otherwise(F.col("name")).alias("rest")))
    rows = names.select("name", "rows", F.regexp_replace("name", "[^0-9]", "").alias("digits"), F.explode(cuts).alias("cut"))
    rows = rows.select("name", "rows", "digits", "cut.*")
    a, b = rows.alias("a"), rows.alias("b")
    at_a, at_b = F.col("a.at"), F.col("b.at")
    whole = (at_a == 0) != (at_b == 0)
    replaced = (at_a > 0) & (at_a == at_b)
    swapped = (at_a > 0) & (at_b > 0) & (F.abs(at_a - at_b) == 1) & (F.col("a.letter") == F.col("b.letter"))
    likelier = (F.col("a.rows") < F.col("b.rows")) | ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.name") > F.col("b.name")))
    met = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.digits") == F.col("b.digits")) & likelier & (whole | replaced | swapped))
    return met.select(
        F.col("a.name").alias("name"), F.col("a.rows").alias("name_rows"),
        F.col("b.name").alias("likely_name"), F.col("b.rows").alias("likely_rows"),
    ).distinct()
