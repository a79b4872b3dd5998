"""Mixing sources to target weights in blocks of equal size.

Each source gets a target in words. Its documents are dealt to shards by a seeded
hash, laid end to end in seeded order, and read as blocks of ``block_words`` words.
Sainte-Lague apportionment gives out the blocks of the whole mix: a party with
``v`` votes claims its k-th block with the quotient ``v / (2k - 1)`` and the highest
quotients win. It is applied to the sources first and then to the shards of each
source, so every shard ends with an integer quota of blocks. A shard takes its
quota as one run of blocks from a seeded start, going round the shard again if the
quota exceeds it. Because the order is random, that run is a random selection that
cuts at most two documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 16
SHARD_WORDS = 2_000_000
#: Documents of a shard at most on average, so that sources without words are split as well.
SHARD_DOCS = 500_000

def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. Together they
    get ``share`` times all words. No target exceeds ``most`` times its source; what is
    cut off there is shared again by weight. The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
    ranked = ranked.withColumn("cap", most * F.col("source_size")).withColumn("fills_at", F.col("cap") / F.col("weight"))
    # Sources fill in the order of cap / weight. With the first of them full, the rest
    # share at one rate; the highest such rate is the one at which nothing is above its cap.
    fill = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy(F.lit(1))
    rated = ranked.withColumn("rate", (share * F.sum("source_size").over(every) - full) / open_weight)
    return rated.select("source", "source_size", F.least(
        F.col("cap"), F.col("weight") * F.max("rate").over(every)).alias("target"))


def apportion(parties: DataFrame, votes: str, seats: Column, group: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group by the Sainte-Lague method.

    Rounding each exact share gives nearly the right house. With m parties the right
    one differs for a party by at most ``1 + share * m / 2`` seats, so only quotients
    in that range compete. Equal quotients go by ``order``. No votes, no seats.
    """
    house = Window.partitionBy(*(group or [F.lit(1)]))
    total, count = F.sum(votes).over(house), F.count(F.lit(1)).over(house)
    part = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    base = parties.withColumn("_part", part).withColumn("_slack", F.ceil(F.col("_part") * count / 2) + 2)
    base = base.withColumn("_seats", seats.cast("long"))
    sure = F.greatest(F.lit(0), F.round(F.col("_part") * F.col("_seats")).cast("long") - F.col("_slack"))
    base = base.withColumn("_sure", F.when(F.col("_part") > 0, sure).otherwise(0))
    base = base.withColumn("_open", F.col("_seats") - F.sum("_sure").over(house))
    claims = base.withColumn("_k", F.explode(F.when(
        F.col("_part") > 0, F.sequence(F.lit(0).cast("long"), 2 * F.col("_slack") + 1)).otherwise(
        F.array(F.lit(0).cast("long")))))
    quotient = F.col("_part") / (2 * (F.col("_sure") + F.col("_k")) + 1)
    contest = Window.partitionBy(*(group or [F.lit(1)])).orderBy(quotient.desc(), *order, "_k")
    won = (F.row_number().over(contest) <= F.col("_open")) & (F.col("_part") > 0)
    return (claims.withColumn("_won", won.cast("long")).groupBy(*parties.columns, "_sure")
            .agg(F.sum("_won").alias("_more"))
            .select(*parties.columns, (F.col("_sure") + F.col("_more")).alias("quota")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """One row per document: what the mix takes of it.

    Columns: the id, ``size`` in words, ``source_size``, ``target`` of its source in
    words, ``taken`` words with repeats, and ``copies``, the whole copies to emit when
    documents must not be cut (as often as the middle word is taken). No document is
    taken more than ``most`` times, rounded up to whole rounds. Null or empty text has size 0 and is never
    taken. A null source is a source of its own. Rows that repeat an id stay apart
    only if their texts differ in size; other columns of ``docs`` are ignored.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = tables.materialise(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                           size.alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    total = Window.partitionBy(F.lit(1))
    sources = apportion(targets, "target", F.round(F.sum("target").over(total) / block_words), [], ["source"])
    # One row per source; the null source joins through a key that is never null.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("name")
    sources = sources.select(name, "source_size", "target", F.col("quota").alias("source_quota")).join(
        sized.groupBy(name).agg(F.count(F.lit(1)).alias("docs")), "name")
    sources = tables.materialise(sources.withColumn("shards", F.greatest(
        F.lit(1), F.ceil(F.col("source_size") / shard_words), F.ceil(F.col("docs") / SHARD_DOCS))).drop("docs"), "source-quotas")
    dealt = (sized.select("id", "size", name).join(sources, "name")
             .withColumn("order", F.xxhash64(F.lit(seed), "id"))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), "shards")))
    shards = dealt.groupBy("name", "shard", "source_quota").agg(F.sum("size").alias("words"))
    quotas = apportion(shards, "words", F.col("source_quota"), ["name"], ["shard"])
    quotas = tables.materialise(quotas.select("name", "shard", "words", "quota"), "shard-quotas")
    line = Window.partitionBy("name", "shard").orderBy("order", "id", "size")
    laid = dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.join(quotas, ["name", "shard"]).withColumn("begin", F.col("end") - F.col("size"))
    # The quota is a run of words [first, first + run) on the shard's line, which repeats.
    run = F.least(F.col("quota") * block_words, (most * F.col("words")).cast("long"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("words") / block_words))
    laid = laid.withColumn("run", run).withColumn(
        "first", F.least(F.pmod(F.xxhash64(F.lit(seed + 2), "name", "shard"), blocks) * block_words, F.col("words")))

    def covered(begin: Column, end: Column) -> Column:
        """Words of [begin, end) that the run covers, over all its rounds."""
        rounds = [F.greatest(F.lit(0), F.least(end + k * F.col("words"), F.col("first") + F.col("run"))
                             - F.greatest(begin + k * F.col("words"), F.col("first")))
                  for k in range(int(most) + 2)]
        return sum(rounds[1:], rounds[0])

    middle = F.col("begin") + F.floor(F.col("size") / 2)
    whole = F.when(F.col("size") > 0, covered(middle, middle + 1)).otherwise(0)
    return laid.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       covered(F.col("begin"), F.col("end")).cast("long").alias("taken"),
                       whole.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: whole rows of ``docs``, each as often as the mix takes it."""
    keyed, key = tables.with_row_key(docs, id_col)
    taken = mix_sources(keyed, key, **options).filter("copies > 0").select(
        key, F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("copy")).drop("copy")
    return keyed.join(taken, key).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, over all ``documents``."""
    return mix_sources(tables.read(spark, data_dir, "documents")).drop("copies")
