"""Mixing document sources to target weights by Pareto order sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthlens.llm.text import free_name
from healthlens.session import checkpointed

MOST_SENT = 100_000
#: Documents of this many words are half as attractive as endless ones, and how far
#: attraction may move a document's inclusion probability towards 0 or 1.
HALF_WORDS = 300
LEANING = 0.5


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """The words each source gives to the mix.

    `sizes` holds one row per source: (source, source_size); other columns stay.  In code point
    order, null last, sources take the `weights` in turn.  Together they get
    `share` times all words, in proportion to their weights, but none more than
    `most_copies` times its own; what that leaves over goes to the others by
    weight.  So the sources that reach their limit are those with the smallest
    limit per weight, and one pass in that order finds them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    rows = sizes.select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1).alias("weight")
    ).withColumn("limit", F.col("source_size") * float(most_copies))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    level = (total - before) / still  # words per unit of weight, if this source and all after it stay below their limits
    full = F.col("limit") <= F.col("weight") * F.col("level")
    rows = rows.withColumn("level", level)
    common = F.max(F.when(~full, F.col("level"))).over(everything)  # that of the first source below its limit
    return rows.select(
        *sizes.columns, F.when(full | common.isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * common)).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Adds to each document how often the mix takes it.

    The new columns, which replace columns of the same names, are size (words),
    source_size, target (words the source gives, see `source_targets`) and
    copies.  A source that gives r times its words takes every document floor(r)
    times.  The rest comes from a Pareto order sample: each document draws
    random odds u/(1-u), which are divided by the odds of its inclusion
    probability; the documents with the smallest ratios are taken, up to the ratio
    at which the words come nearest to the target.  The probabilities of a source
    average r - floor(r) over its words and are higher for longer documents,
    which hold more that stands together.

    u is a hash of the id and the text, so reruns agree, and rows that repeat a
    document share its fate.  Documents without words, and those of a source
    without words, are taken as their source's copies say and give none.

    The cut of a source is found in two steps over narrow rows: first over
    about sqrt(n) bins of the ratio, then over the rows of the bin in which the
    cut lies.  So a source with most of all rows burdens no single task.
    """
    at, text = free_name(docs, "at"), F.col(text_col)
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11)
    drawn = docs.withColumn(
        at, F.struct(F.col(source_col).alias("source"), word_count(text).alias("size"), ((bits + 0.5) / float(1 << 53)).alias("u"))
    )
    sized = drawn.select(f"{at}.*").transform(checkpointed)
    attraction = F.col("size") / (F.col("size") + HALF_WORDS)
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.coalesce(F.try_divide(F.sum(attraction * F.col("size")), F.sum("size")), F.lit(0.0)).alias("common")
    )
    targets = source_targets(sizes, weights, share, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plans = targets.withColumn("certain", F.floor(ratio)).withColumn("inclusion", ratio - F.col("certain"))
    plans = plans.withColumn("need", F.col("inclusion") * F.col("source_size")).transform(checkpointed)

    same_source = F.col("p.source").eqNullSafe(F.col("d.source"))

    def order(u: Column, size: Column) -> Column:
        # The leaning averages 0 over a source's words and stays between -1 and 1.
        leaning = (size / (size + HALF_WORDS) - F.col("common")) / F.greatest("common", 1 - F.col("common"))
        chance = F.col("inclusion") + LEANING * leaning * F.least("inclusion", 1 - F.col("inclusion"))
        ratio = (u / (1 - u)) / (chance / (1 - chance))
        return ratio / (1 + ratio)  # from 0 to 1, in the same order

    bins = max(1, math.isqrt(sized.count()))
    ranked = sized.alias("d").join(_to_all(plans).alias("p"), same_source).where("inclusion > 0 and size > 0").select(
        "d.source", "size", "need", order(F.col("u"), F.col("size")).alias("order"), F.floor(order(F.col("u"), F.col("size")) * bins).alias("bin")
    )
    upwards = Window.partitionBy("source").orderBy("bin")
    filled = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
    filled = filled.withColumn("upto", F.sum("words").over(upwards))
    cut_bin = filled.where("upto >= need and upto - words < need").select(
        F.col("source"), "bin", (F.col("upto") - F.col("words")).alias("below")
    )
    inside = ranked.alias("d").join(cut_bin.alias("p"), same_source & (F.col("d.bin") == F.col("p.bin"))).groupBy(
        "d.source", "order"
    ).agg(F.sum("size").alias("words"), F.first("need").alias("need"), F.first("below").alias("below"))
    upto = F.col("below") + F.sum("words").over(Window.partitionBy("source").orderBy("order"))
    nearest = F.struct(F.abs(F.col("upto") - F.col("need")).alias("miss"), F.col("order").alias("cut"))
    none = F.struct(F.abs(F.col("below") - F.col("need")).alias("miss"), (F.floor(F.col("order") * bins) / bins).alias("cut"))
    cuts = inside.withColumn("upto", upto).groupBy("source").agg(
        F.least(F.min(nearest), F.min(none)).alias("best")
    ).select("source", "best.cut")
    plans = plans.alias("p").join(cuts.alias("d"), same_source, "left").select(
        "p.*", F.coalesce("cut", F.lit(-1.0)).alias("cut")
    ).transform(checkpointed)

    taken = drawn.alias("d").join(_to_all(plans).alias("p"), F.col("p.source").eqNullSafe(F.col(f"d.{at}.source")))
    extra = F.when(F.col("inclusion") > 0, (order(F.col(f"{at}.u"), F.col(f"{at}.size")) <= F.col("cut")).cast("long")).otherwise(F.lit(0))
    new = {
        "size": F.col(f"{at}.size"),
        "source_size": F.col("p.source_size"),
        "target": F.col("p.target"),
        "copies": (F.col("p.certain") + extra).cast("long"),
    }
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() not in new]
    return taken.select(*kept, *[v.alias(k) for k, v in new.items()])


def _to_all(plans: DataFrame) -> DataFrame:
    """Sends the sources' rows to all executors while they are few, so that the
    texts need no shuffle.  Otherwise Spark chooses the join."""
    return F.broadcast(plans) if plans.count() <= MOST_SENT else plans
