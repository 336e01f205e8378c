"""Pipeline that turns raw documents into a sharded training corpus.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
session's shared directory, so losing an executor only reruns in-flight tasks. Every stage processes
full texts, passes extra columns through, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.llm.decontamination import decontaminate
from tallyguard.llm.language_id import filter_by_language, train_identifier
from tallyguard.llm.mixing import apply_mix
from tallyguard.llm.near_duplicates import remove_near_duplicates
from tallyguard.llm.queries import TRAINING_MIX, read_benchmark, read_documents
from tallyguard.llm.sharding import assign_shards
from tallyguard.sources.scratch import materialize, scratch_space


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Unlabelled rows are classified
    like any other, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest id.

    Null ids sort last, and duplicate rows are kept once. Texts with no words are never treated as
    duplicates.
    """
    return remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    All copies of a contaminated row are dropped, even with a null id. Null and empty texts are kept.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to 1.5 times the word count, with source weights cycling through 3, 1, 2.

    Null is a separate source, and null texts count as zero words. Duplicate rows are sampled the
    same number of times.
    """
    return apply_mix(docs, TRAINING_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight balanced shards, adding ``size``, ``shard`` and ``slot`` columns.

    Duplicate and all-null rows also get a slot. Existing columns with these names are overwritten.
    """
    return assign_shards(docs, 8)


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output is retained."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, last_stage) = STAGES
    with scratch_space(spark, "corpus-stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "corpus")
