"""Mix sources to target weights with hash thresholds found from histograms.

Every document has a fixed hash. A source takes all its documents a whole number of times, and once more
those under a hash threshold. The threshold comes from word counts summed by source and leading hash bits:
only the bucket in which the budget ends is summed again by the next bits. Nothing is sorted, and any run
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import Stored

#: Target weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Most times that a document may be taken.
MOST_REPEATS = 3
#: Hash bits that one histogram resolves, and the number of histograms.
BITS, LEVELS = 12, 3
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has one row per source: (source, source_size). What a full source cannot take goes to the
    others by weight. With the sources ordered by how soon they are full, the common level at which all
    budgets are spent is the largest one that any prefix of full sources leaves.
    """
    cycle = F.array(*map(F.lit, weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shared = sizes.withColumn("weight", F.element_at(cycle, (F.pmod(place, F.lit(len(weights))) + 1).cast("int")).cast("double"))
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(F.col("source_size") * most).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max("level").over(everything)
    shared = shared.withColumn("total", F.sum("source_size").over(everything)).withColumn("level", (F.col("total") - before) / left)
    return shared.select("source", "source_size", F.least(F.col("source_size") * float(most), F.col("weight") * level).alias("target"))


def _boundary(sized: DataFrame, state: DataFrame, level: int) -> DataFrame:
    """The documents that a level still has to sum: all at first, then those in the bucket where a budget ends."""
    if not level:
        return sized
    inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("prefix"))
    return sized.join(state.select("of", "prefix"), inside, "left_semi")


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the whole repeats and the leading hash bits below which documents are taken once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("repeats", whole).withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
    state = state.withColumn("prefix", F.lit(0).cast("long")).withColumnRenamed("source", "of")
    for level in range(LEVELS):
        inside = _boundary(sized, state, level).groupBy("source", F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).alias("bits")).agg(F.sum("size").alias("sum"))
        same = F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("bits", BITS) == F.col("prefix"))
        upto = F.sum("sum").over(Window.partitionBy("of").orderBy("bits"))
        histogram = state.join(inside, same, "left").withColumn("upto", upto)
        # The budget ends in the first bucket that passes it; the last level takes that bucket if this is nearer.
        enough = F.col("upto") - (F.col("sum") / 2 if level == LEVELS - 1 else 0) > F.col("budget")
        past = F.when(enough, F.struct("bits", (F.col("upto") - F.col("sum")).alias("spent")))
        kept = ["source_size", "target", "repeats", "budget", "prefix"]
        found = histogram.groupBy("of").agg(*(F.first(c).alias(c) for c in kept), F.min(past).alias("end"))
        after = F.shiftleft(F.col("prefix") + 1, BITS)  # nothing passes the budget: all of the prefix is taken
        state = found.select("of", *kept[:3], (F.col("budget") - F.coalesce("end.spent", F.lit(0))).alias("budget"), F.coalesce("end.bits", after).alias("prefix"))
        state = Stored(state, "mix_boundaries").df  # one row per source
    return state.select(F.col("of").alias("from_source"), "source_size", "target", "repeats", F.col("prefix").alias("threshold"))


def mix_thresholds(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """What each source gives to the mix, from its documents' (source, size, hash)."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    return _thresholds(sized, targets)


def _sized(documents: DataFrame, text: str, key: str, source: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), size.alias("size"), F.xxhash64(F.col(key)).alias("hash"))
    return Stored(rows, "document_sizes").df


def _repeats(most: int) -> Column:
    once_more = (F.shiftrightunsigned("hash", 64 - BITS * LEVELS) < F.col("threshold")).cast("long")
    return F.least(F.col("repeats") + once_more, F.lit(most)).cast("int")


def mix_sources(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often a mix by source weight takes each document.

    Returns (``key``, size, source_size, target, repeats, taken), one row per input row: the document's
    number of words, its source's words and target, how often the document is taken, and the words that
    this makes. Null and empty texts have size 0 and are taken as their hash says. Rows with equal keys are
    taken or left together. A null source is a source of its own. Other columns are ignored.
    """
    sized = _sized(documents, text, key, source)
    mixed = sized.join(mix_thresholds(sized, weights, most), F.col("source").eqNullSafe(F.col("from_source"))).withColumn("repeats", _repeats(most))
    return mixed.select(F.col("key").alias(key), "size", "source_size", F.col("target").cast("double").alias("target"), "repeats", (F.col("size") * F.col("repeats")).alias("taken"))


def take_mix(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The documents of a mix by source weight, with all their columns, each as often as the mix takes it.

    The same choice as ``mix_sources``. Texts stay where they are: only the few numbers of each source travel.
    """
    thresholds = mix_thresholds(_sized(documents, text, key, source), weights, most)
    named = thresholds.select(*(F.col(c).alias(f"_mix_{c}") for c in ("from_source", "repeats", "threshold")))
    once_more = (F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - BITS * LEVELS) < F.col("_mix_threshold")).cast("long")
    times = F.least(F.col("_mix_repeats") + once_more, F.lit(most)).cast("int")
    taken = documents.join(named, F.col(source).cast("string").eqNullSafe(F.col("_mix_from_source"))).withColumn("_mix_times", times).filter("_mix_times > 0")
    return taken.withColumn("_mix_time", F.explode(F.sequence(F.lit(1), F.col("_mix_times")))).select(*documents.columns)


def source_mix(spark, base_dir: str) -> DataFrame:
    """Mix of the ``documents`` table by source weight."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
