"""Exact duplicate removal over an extendible-hash index kept as shared files.

Every document is reduced to a 64-bit key of its normalised text (A-Z lower-cased).
The index has one entry per distinct key. Its directory starts small; while a bucket
stands for more than ``bucket_docs`` documents its depth doubles, which splits the bucket
by the next bit of the key. A bucket that no bit can split, because one text has very
many copies, is dealt to several owners instead.

Documents look up their bucket in the directory and their key in the bucket. A key with
several documents is only a suspicion: the owner of the bucket chains the texts behind
the key and compares them byte by byte. Two different texts with one key stay two chain
members. Owners of one bucket pass on one row per text, so copies never meet in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import tables

START_DEPTH, MAX_DEPTH = 4, 18
BUCKET_DOCS = 1000
#: A bucket of the deepest level is dealt to several owners from this many times its fair share.
CROWDED = 16

EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS norm FROM documents),
     g AS (SELECT norm, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY norm)
SELECT d.doc_id, g.keep_id, g.group_size, d.doc_id = g.keep_id AS kept, sha256(d.norm) AS text_sha256
FROM d JOIN g ON d.norm = g.norm
"""


def directory(entries: DataFrame, bucket_docs: int = BUCKET_DOCS, start_depth: int = START_DEPTH,
              max_depth: int = MAX_DEPTH) -> DataFrame:
    """Directory of the index: ``(slot, bucket, depth, owners)`` for the leading ``max_depth`` key bits.

    ``entries`` has one row ``(key, n_docs)`` per distinct key. A slot belongs to the
    shallowest bucket on its path that stands for at most ``bucket_docs`` documents;
    ``bucket`` is the first slot that the bucket covers. Only buckets of the deepest
    level can hold more, and have an owner for every ``bucket_docs``. The table has at
    most ``2 ** max_depth`` rows.
    """
    slots = (entries.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("slot"))
             .agg(F.sum("n_docs").alias("docs")))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(start_depth), F.lit(max_depth))))
    levels = levels.withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)"))
    fits = (levels.groupBy("depth", "bucket").agg(F.ceil(F.sum("docs") / bucket_docs).cast("int").alias("owners"))
            .filter((F.col("owners") == 1) | (F.col("depth") == max_depth)))
    return (levels.join(fits, ["depth", "bucket"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "bucket", "owners")).alias("first"))
            .select("slot", "first.bucket", "first.depth", "first.owners"))


def look_up(keyed: DataFrame, slots: DataFrame, max_depth: int) -> DataFrame:
    """``keyed`` with the ``bucket`` of each key and its number of ``owners``."""
    # Bounded: the directory has at most 2 ** max_depth rows of four numbers.
    return (keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - max_depth))
            .join(F.broadcast(slots.drop("depth")), "slot").drop("slot"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     key_bits: int = 64, bucket_docs: int = BUCKET_DOCS,
                     max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per document: ``(id, keep_id, group_size, kept, text_sha256)``.

    Of equal texts the largest id stays. Null text counts as empty, so null and empty
    texts are copies of each other. Rows without an id count in ``group_size`` and
    never win against a row with one. Rows that repeat an id repeat in the result.
    Other columns of ``docs`` are ignored. ``key_bits`` under 64 weakens the key,
    which makes chains longer but never changes the result.
    """
    norm = tables.lower_ascii(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), norm.alias("norm"))
    key = F.shiftleft(F.xxhash64("norm"), 64 - key_bits)
    prints = tables.materialise(
        texts.select("id", key.alias("key"), F.sha2("norm", 256).alias("text_sha256")), "fingerprints")
    entries = tables.materialise(prints.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs")), "hash-entries")
    fair = math.ceil(CROWDED * prints.count() / 2 ** max_depth)
    slots = tables.materialise(
        directory(entries, max(bucket_docs, fair), min(START_DEPTH, max_depth), max_depth), "hash-directory")
    index = tables.materialise(look_up(entries, slots, max_depth).repartitionByRange("bucket", "key")
                               .sortWithinPartitions("bucket", "key"), "hash-index")
    # The hint keeps one plan at every size: texts are moved once and never sorted.
    suspects = (index.filter("n_docs > 1")
                .select("bucket", F.explode(F.sequence(F.lit(0), F.col("owners") - 1)).alias("owner"), "key")
                .hint("shuffle_hash"))
    dealt = (look_up(texts.withColumn("key", key), slots, max_depth)
             .withColumn("owner", F.pmod(F.xxhash64("id"), "owners").cast("int")))
    members = (dealt.join(suspects, ["bucket", "owner", "key"], "left_semi").groupBy("bucket", "owner", "key", "norm")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    chains = (members.groupBy("key", "norm").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .select("key", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = prints.join(chains, ["key", "text_sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    Rows with missing or repeated ids are told apart by their place in the table.
    """
    keyed, key = tables.with_row_key(docs, id_col)
    kept = exact_duplicates(keyed, key, text_col).filter("kept").select(key)
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, over the whole ``documents`` table."""
    return exact_duplicates(tables.read(spark, data_dir, "documents"))
