"""Build a tokenized training mix from raw documents.

The pipeline removes toxic documents, exact duplicates and near duplicates, in that order. The
remaining documents are resampled to the target source weights and tokenized. Each stage is
materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at most
part of one stage.

Every stage treats null text as empty, sorts null ids last, returns empty output for empty input,
and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.llm import exact_dedup, mixing, queries, simhash, toxicity
from crowdtone.llm.execution import stage
from crowdtone.storage.workspace import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels in ``sf_dir``; no-op without any."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates by SimHash distance, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target word share, using a row at most twice."""
    weights = mixing.cyclic_source_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_VOLUME, queries.MAX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, into ``token_ids`` and their decoded ``text``."""
    return queries.round_trip_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = queries.read_table(spark, sf_dir)
    *intermediate_transforms, final_transform = (transform for _, transform in STAGES)
    with scratch_folder(spark) as scratch_dir:
        for transform in intermediate_transforms:
            docs = stage(transform(spark, docs, sf_dir), scratch_dir)
        return stage(final_transform(spark, docs, sf_dir))
