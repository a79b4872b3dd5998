"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return
the columns of ``documents``. ``run`` writes every stage to the shared work folder and
reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import exact_dedup, mixing, near_dedup, packing, tables, toxicity
from tripcast.llm.encoding import tokenizer_json


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that do not count as toxic for a classifier trained on the ``labels`` table."""
    tables.ship_package(spark)
    labels = tables.read(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    scored = toxicity.score_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.filter(F.col("toxicity") < toxicity.TOXIC_FROM).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    tables.ship_package(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents of each source towards its target share; some are taken twice, some not at all."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences; one row per piece."""
    tables.ship_package(spark)
    return packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.materialise(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
