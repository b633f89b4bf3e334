"""Mix sources by temperature: flatten their token shares and repeat small sources.

Each source's share of all tokens is raised to an exponent from 1 (the corpus as it is) down to
0 (all sources alike). No source is read more often than a limit, which leaves the others as they
are. Bisection finds the smallest exponent that keeps the entropy of that mix within its limit.
Every source is then read in
*epochs*: each is a new permutation of the source's blocks, and the last one ends when the
source's budget is used up. All sources are read side by side, each spread evenly over the whole
order, so that every part of it has the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookshelf.llm.stored import stored

BLOCKS = 1_024  # of each source
STEPS = 4_096  # in which the place of a block within an epoch is told


def count_words(text: Column) -> Column:
    """Words of a text and one end mark; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)).cast("long") + 1


def find_exponent(sources: DataFrame, target_entropy: float, max_repeats: float, passes: int = 5) -> float:
    """The smallest exponent within the target, for ``sources`` with a positive column ``tokens``.

    ``target_entropy`` is a share, from 0 to 1, of the entropy of equal sources. The mix is that in
    which no source is read more than ``max_repeats`` times as often as the largest. Each pass over
    the sources tries 15 exponents and cuts the interval in 16, so the table of sources stays
    distributed. 1 if no smaller exponent keeps the target.
    """
    totals = sources.agg(F.count(F.lit(1)).alias("n"), F.max("tokens").alias("high")).first()
    if not totals.n or totals.n == 1:
        return 1.0
    share = F.log(F.col("tokens") / totals.high)
    low, high = 0.0, 1.0
    for _ in range(passes):
        tried = [low + (high - low) * i / 16 for i in range(0 if low == 0 else 1, 16)]
        weights = [F.least(share * a, share + math.log(max_repeats)) for a in tried]
        sums = sources.agg(*[F.sum(F.exp(w)) for w in weights], *[F.sum(F.exp(w) * w) for w in weights]).first()
        within = []
        for a, z, weighted in zip(tried, sums, sums[len(tried):]):
            entropy = math.log(z) - weighted / z
            if entropy <= target_entropy * math.log(totals.n) + 1e-12:
                within.append(a)
        step = (high - low) / 16
        high = min(within, default=high)
        low = max(0.0, high - step)
        if high == 0:
            break
    return high


def mix_sources(docs: DataFrame, count: Callable[[Column], Column], target_entropy: float, max_repeats: float,
                seed: int = 0) -> DataFrame:
    """``doc`` (a row of ``docs``), ``epoch``, and ``place``, from 0 to 1, at which it is read.

    The budget is the smallest that reads every document at least once, so no source loses any,
    and a source's tokens relative to others follow its weight. Documents without a source, or
    with an empty one, form one source. Repeated rows count as separate documents. ``count`` gives
    the tokens of a text and must be positive. An empty table stays empty.

    Texts are counted once, into a stored table with a row per block. Spark sends the plan made
    from it to the documents while it is small, so they needn't be shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("doc"), F.coalesce("source", F.lit("")).alias("source"),
                       F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("hash")) \
        .withColumn("part", F.pmod("hash", F.lit(BLOCKS)))
    parts = stored(rows.groupBy("source", "part").agg(F.sum(count(F.col("doc.text"))).alias("tokens")), "block-sizes")
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    largest = sources.agg(F.max("tokens")).first()[0] or 1

    # Weights are shares to the exponent, so a source is read this many times if the largest is read once.
    epochs = F.least(F.pow(F.lit(largest) / F.col("all"), F.lit(1 - exponent)), F.lit(float(max_repeats)))
    whole = F.floor(epochs + 1e-9)
    plan = sources.withColumnRenamed("tokens", "all").select(
        "source", "all", epochs.alias("epochs"), whole.cast("int").alias("whole"), (F.greatest(epochs - whole, F.lit(0)) * F.col("all")).alias("rest"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "whole", "part"), "part")
    plan = parts.join(plan, "source").withColumn("left", F.col("rest") - F.sum("tokens").over(order) + F.col("tokens"))
    # Each epoch reads the blocks in an order of its own; a block's place is what its source has read before it.
    turn = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "part"), "part")
    read = (F.sum("tokens").over(turn) - F.col("tokens")) / F.col("all") * STEPS
    places = plan.withColumn("epoch", F.explode(F.sequence(F.lit(0), "whole"))) \
        .select("source", "part", F.struct("epoch", read.cast("int").alias("step")).alias("reading")) \
        .groupBy("source", "part").agg(F.sort_array(F.collect_list("reading"))["step"].alias("steps"))
    # Small numbers and few different ones keep this table small, so that Spark can send it to the documents.
    extra = F.when(F.col("left") >= F.col("tokens"), 1).when(F.col("left") <= 0, 0)
    plan = stored(plan.join(places, ["source", "part"]).select(
        "source", "part", "epochs", "whole", extra.alias("extra"), F.when(extra.isNull(), F.col("left")).alias("left"), "steps"),
        "block-plan")

    dealt = rows.join(plan, ["source", "part"])
    # Only the block in which the budget ends is read document by document.
    ends_here = F.col("extra").isNull()
    inside = Window.partitionBy("source", "part").orderBy("hash", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    last = dealt.where(ends_here).withColumn("tokens", count(F.col("doc.text"))) \
        .withColumn("extra", (F.sum("tokens").over(inside) <= F.col("left")).cast("int")).drop("tokens")
    times = F.col("whole") + F.col("extra")
    return dealt.where(~ends_here).unionByName(last) \
        .select("doc", "epochs", F.posexplode(F.slice("steps", F.lit(1), times)).alias("epoch", "step")) \
        .select("doc", "epoch", ((F.col("epoch") + F.col("step") / STEPS) / F.col("epochs")).alias("place"))
