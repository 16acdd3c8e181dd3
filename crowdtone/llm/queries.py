"""Predefined corpus queries over a folder with ``documents``, ``labels`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from crowdtone.llm import bpe, mixing, toxicity
from crowdtone.llm.boilerplate import remove_boilerplate
from crowdtone.llm.exact_dedup import find_exact_duplicates
from crowdtone.llm.execution import use_sequential_reads
from crowdtone.llm.factorization import FactorizationMachine
from crowdtone.llm.sharding import write_shards
from crowdtone.llm.simhash import simhash_groups
from crowdtone.llm.token_counts import count_tokens
from crowdtone.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from crowdtone.llm.vocabulary import Vocabulary
from crowdtone.storage.workspace import unique_folder_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
BOILERPLATE_SITES = 4
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

EXACT_COPIES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW copies AS (PARTITION BY text)
"""

WITHOUT_BOILERPLATE_SQL = rf"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT n, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM numbered)),
widespread AS (
    SELECT trimmed FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed != '')
    GROUP BY trimmed HAVING count(*) >= {BOILERPLATE_SITES}),
kept AS (
    SELECT n, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS kept_lines
    FROM lines ANTI JOIN widespread USING (trimmed) GROUP BY n)
SELECT doc_id, source, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
    coalesce(len(lines), 0)::INT AS n_lines,
    (coalesce(len(lines), 0) - coalesce(kept_lines, 0))::INT AS removed_lines
FROM numbered LEFT JOIN kept USING (n)
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    use_sequential_reads(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id with the same whitespace-normalized text."""
    dedup_results = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def round_trip_tokens(documents: DataFrame) -> DataFrame:
    """Encode to ``token_ids``, decode back to ``text``, and add the token count and digests."""
    vocabulary = Vocabulary(TOKENIZER)
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.decode(bpe.encode(documents, vocabulary), vocabulary).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(joined_ids, 256),
            "decoded_sha256": sha2("text", 256),
        }
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = round_trip_tokens(read_table(spark, data_dir).select("doc_id", "text"))
    return encoded.drop("token_ids", "text")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in four or more sources from every document."""
    documents = read_table(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(documents, col("source"), BOILERPLATE_SITES)


def toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on the ``labels`` table, holding out 20% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def shard_assignments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write eight shards clustered by language, source and length, and return the assignments."""
    folder = folder or unique_folder_path(spark, "shards")
    sharded = write_shards(
        read_table(spark, data_dir), folder, SHARD_DIMENSIONS, SHARDS
    )
    return sharded.select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the host link graph."""
    classified = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counted = count_tokens(read_table(spark, data_dir), Vocabulary(TOKENIZER))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counted.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5x the corpus size."""
    documents = read_table(spark, data_dir)
    weights = mixing.cyclic_source_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, MIX_VOLUME, MAX_EPOCHS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 4)."""
    groups = simhash_groups(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
