"""Catalogue authors that a misspelled name may stand for.

Two names within two edits have a common rest after at most two deletions from each. So each name is
listed under all its rests, by hash, and only names that share one are compared. Long names have too
many rests: they are cut in three instead, and one of the parts must stand unchanged in the other
name, at most two characters from its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookshelf.functions.text import normal_form

EDITS = 2
LONG = 32  # characters; a name of this length has about 500 rests


def _without_one(name: Column) -> Column:
    """All texts that one deletion can make of ``name``."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _rests(name: Column) -> Column:
    """Hashes of ``name`` after up to two deletions; no text of up to two characters is left out."""
    once = _without_one(name)
    twice = F.flatten(F.transform(F.filter(once, lambda t: t != ""), _without_one))
    return F.array_distinct(F.transform(F.concat(F.array(name), once, twice), lambda t: F.xxhash64(t)))


def _parts(length: Column) -> Column:
    """(number, start, size) of the three parts of a name of some length."""
    third = F.floor(length / 3).cast("int")
    return F.array(*[F.struct(F.lit(i).alias("part"), (third * i + 1).alias("start"), (
        third if i < EDITS else length - third * EDITS).alias("size")) for i in range(EDITS + 1)])


def corrections(names: DataFrame, books: DataFrame) -> DataFrame:
    """(name, norm_author, distance): every catalogue author one or two edits from a name that matches none.

    An edit inserts, deletes or replaces one character of the normal form, so case, white space runs and
    the form of accents are none. Names that are null, empty or an author's own give no row.
    """
    authors = books.select(normal_form(F.col("author")).alias("norm_author")).where(F.col("norm_author") != "").distinct()
    asked = names.select("name").distinct().withColumn("norm", normal_form(F.col("name"))).where(F.col("norm") != "") \
        .join(authors.select(F.col("norm_author").alias("norm")), "norm", "left_anti")
    distinct = asked.select("norm").distinct()

    short = F.length("norm") <= LONG + EDITS
    by_rest = distinct.where(short).select("norm", F.explode(_rests(F.col("norm"))).alias("rest")).join(
        authors.where(F.length("norm_author") <= LONG + EDITS)
        .select("norm_author", F.explode(_rests(F.col("norm_author"))).alias("rest")), "rest")

    own = authors.where(F.length("norm_author") > LONG).withColumn("length", F.length("norm_author")) \
        .select("norm_author", "length", F.inline(_parts(F.col("length")))) \
        .select("norm_author", "length", "part", F.xxhash64(F.expr("substring(norm_author, start, size)")).alias("piece"))
    near = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    met = distinct.where(F.length("norm") > LONG).select("norm", F.explode(F.transform(
        near, lambda d: F.length("norm") + d)).alias("length")).select("norm", "length", F.inline(_parts(F.col("length")))) \
        .select("*", F.explode(near).alias("shift")).where("start + shift > 0") \
        .select("norm", "length", "part", F.xxhash64(F.expr("substring(norm, start + shift, size)")).alias("piece"))
    by_part = met.join(own, ["length", "part", "piece"])

    pairs = by_rest.select("norm", "norm_author").unionByName(by_part.select("norm", "norm_author")).distinct() \
        .withColumn("distance", F.levenshtein("norm", "norm_author", EDITS)).where(F.col("distance") >= 0)
    return asked.join(pairs, "norm").select("name", "norm_author", "distance")
