"""Names that are probably misspelt, found by comparing them with one letter left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def misspelt_names(names: DataFrame, place: str = "place") -> DataFrame:
    """Names one character away from a more frequent name of the same place.

    ``names`` has one row per ``place`` and ``name`` with its ``rows``. Two names are similar when
    inserting, removing or replacing one code point turns one into the other. The suggestion is
    the similar name with most rows, of equals the smallest.

    Each name is written once as it is and once without each of its letters. Similar names meet
    in such a text, and each needs only the best name there, so no pairs of names are formed. The
    names that can meet in one text differ from it by a single letter, which bounds their number.
    The work grows with the square of a name's length.
    """
    # Smaller is better: more rows, then the smaller name.
    me = F.struct((-F.col("rows")).alias("minus"), F.col("name").alias("name"))
    whole = names.select(place, F.col("name").alias("text"), F.lit(0).alias("cut"), me.alias("me"))
    letters = names.filter(F.length("name") > 0).select(
        place, "name", "rows", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("cut"))
    shortened = letters.select(
        place, F.concat(F.expr("substring(name, 1, cut - 1)"), F.expr("substring(name, cut + 1)")).alias("text"),
        "cut", me.alias("me"))

    is_whole = F.col("cut") == 0
    same_text = Window.partitionBy(place, "text")
    # The same letter replaced: two names are equal without their letter at this position.
    replaced = F.min("me").over(Window.partitionBy(place, "text", "cut"))
    longer = F.min(F.when(~is_whole, F.col("me"))).over(same_text)
    shorter = F.min(F.when(is_whole, F.col("me"))).over(same_text)
    best = F.when(is_whole, longer).otherwise(F.least(replaced, shorter))
    return (whole.unionByName(shortened).select(place, "me", best.alias("best"))
            .groupBy(place, "me").agg(F.min("best").alias("best"))
            .filter(F.col("best.minus") < F.col("me.minus"))
            .select(place, F.col("me.name").alias("name"), (-F.col("me.minus")).alias("rows"),
                    F.col("best.name").alias("suggestion"), (-F.col("best.minus")).alias("suggestion_rows")))
