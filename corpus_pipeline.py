"""From raw documents to token ids: one pass of a training corpus through five stages.

Each stage takes all documents that the stage before it kept and is saved
before the next one begins, so a run that loses executors repeats one stage at
most.  Every stage but the last keeps the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.llm.bpe import encoded_with_digests
from claimlake.llm.exact import drop_exact_copies
from claimlake.llm.minhash import MinHash, drop_near_copies
from claimlake.llm.mixing import mix_sources
from claimlake.llm.quality import keep_good
from claimlake.sources.files import saved_table
from claimlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that break a quality rule or that the trained classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, white space aside."""
    return drop_exact_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more over runs of five words."""
    # With 50 bands a pair at 0.8 is missed about 3 times in ten million.
    return drop_near_copies(docs, MinHash(percent=80, bands=50))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their share of the words."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return encoded_with_digests(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_equal_documents),
    ("near dedup", drop_similar_documents),
    ("source mix", mix_to_weights),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
