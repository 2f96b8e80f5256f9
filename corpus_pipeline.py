"""From raw documents to token shards: the corpus preparation in five stages.

Each stage takes all rows that the one before it kept. All but the last return
the columns of the documents table; the last returns what each sequence of the
written shards holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlake.llm.decontamination import drop_contaminated
from litlake.llm.frames import stored
from litlake.llm.mixing import documents_in_mix
from litlake.llm.near_duplicates import drop_near_duplicates
from litlake.llm.quality import keep_good_documents
from litlake.llm.token_shards import read_vocabulary, write_token_shards
from litlake.session import fresh_workspace
from litlake.sources.catalog import read_source


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return documents_in_mix(docs)


def write_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order."""
    return write_token_shards(docs, fresh_workspace(spark, "token-shards"), vocabulary=read_vocabulary())


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token shards", write_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
