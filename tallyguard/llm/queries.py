"""Queries that run each corpus operator on a data directory, with equivalent SQL where possible."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import quality
from tallyguard.llm.decontamination import contamination_report
from tallyguard.llm.language_id import identify_languages, train_identifier
from tallyguard.llm.language_model import score_documents, train_language_model
from tallyguard.llm.licenses import scan_licenses
from tallyguard.llm.mixing import MixConfig, plan_mix
from tallyguard.llm.near_duplicates import find_near_duplicates
from tallyguard.llm.sharding import assign_shards
from tallyguard.llm.token_store import read_token_store, write_token_store
from tallyguard.llm.tokenizing import TextEncoder
from tallyguard.llm.words import text_or_empty
from tallyguard.queries.inputs import get_table_path
from tallyguard.sources.scratch import make_unique_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), total_share=1.5, max_copies=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def word_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the word-level BPE tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards balanced by byte size."""
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), 8
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains verbatim or paraphrased."""
    return contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, train_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a mix 1.5 times the size of the corpus."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out one seventh of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    scores = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and token ID checksum."""
    encoder = TextEncoder.from_file(word_tokenizer_file(), end_id=1, by_word=True)
    store_path = make_unique_path(spark, "token-store")
    write_token_store(read_documents(spark, data_dir), encoder, store_path)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's ledger entry against the first and latest quality policies."""
    ledger = quality.write_ledger(
        read_documents(spark, data_dir), make_unique_path(spark, "ledger")
    )
    return quality.apply_policy(
        ledger.withColumn("base_failed", ~quality.passes_policy(1))
    )


QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
        || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len(list_filter(regexp_extract_all(body, '\w+'),
            lambda word: regexp_full_match(word, '(?i)({"|".join(quality.INSULTS)})s?')
        )) AS n_insults
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, [
        n_words < 10,
        100 * n_repeat_words > 20 * n_words,
        100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 1,
        100 * n_symbols > 10 * n_words,
        word_chars NOT BETWEEN 2 * n_words AND 15 * n_words,
        2 * n_letters < word_chars,
        100 * n_capitals > 40 * n_letters,
        100 * n_insults > n_words AND n_insults > 1
    ] AS failed FROM measured
)
SELECT * EXCLUDE (failed),
    list_sum(list_transform(failed, lambda fails, place: fails::INT << (place - 1)))::BIGINT
        AS failure_bits,
    failed[1] OR failed[2] AS base_failed,
    NOT list_bool_or(failed) AS kept,
    3 AS policy,
    coalesce(array_to_string(list_where(['too_short', 'repeated_phrases', 'repeated_lines',
        'symbols', 'odd_word_length', 'few_letters', 'shouting', 'insults'], failed), ','), '')
        AS failed_rules
FROM judged
"""
