"""Document quality rules, with results stored in a ledger of failure bitmasks.

Texts are read once. The ledger stores each document's metrics and one bit per failed rule. A policy
is a mask over those bits, so filtering with another policy version or running rule ablations reads
only the ledger. All logic uses built-in Spark expressions.
"""

import operator
from collections.abc import Mapping
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.records import explode_records, make_struct
from tallyguard.llm.words import WORD_PATTERN, select_texts

WINDOW_WORDS = 5

# Common English insults.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


class Rule(IntFlag):
    """Bit flag for each rule. Stored ledgers depend on these values, so add new rules at the end."""

    TOO_SHORT = 1 << 0
    REPEATED_PHRASES = 1 << 1
    REPEATED_LINES = 1 << 2
    SYMBOLS = 1 << 3
    ODD_WORD_LENGTH = 1 << 4
    FEW_LETTERS = 1 << 5
    SHOUTING = 1 << 6
    INSULTS = 1 << 7


_BASE_RULES = Rule.TOO_SHORT | Rule.REPEATED_PHRASES
_FORMAT_RULES = (
    Rule.REPEATED_LINES | Rule.SYMBOLS | Rule.ODD_WORD_LENGTH | Rule.FEW_LETTERS
)
_TONE_RULES = Rule.SHOUTING | Rule.INSULTS

# Rules enforced by each policy version.
POLICIES: Mapping[int, Rule] = {
    1: _BASE_RULES,
    2: _BASE_RULES | _FORMAT_RULES,
    3: _BASE_RULES | _FORMAT_RULES | _TONE_RULES,
}
LATEST_POLICY = max(POLICIES)


def _failure_conditions() -> dict[Rule, Column]:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    return {
        Rule.TOO_SHORT: n_words < 10,
        Rule.REPEATED_PHRASES: exceeds_percent("n_repeat_words", 20, "n_words"),
        Rule.REPEATED_LINES: exceeds_percent("n_dup_lines", 30, "n_lines")
        & (F.col("n_dup_lines") > 1),
        Rule.SYMBOLS: exceeds_percent("n_symbols", 10, "n_words"),
        Rule.ODD_WORD_LENGTH: ~word_chars.between(2 * n_words, 15 * n_words),
        Rule.FEW_LETTERS: 2 * F.col("n_letters") < word_chars,
        Rule.SHOUTING: exceeds_percent("n_capitals", 40, "n_letters"),
        Rule.INSULTS: exceeds_percent("n_insults", 1, "n_words")
        & (F.col("n_insults") > 1),
    }


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by duplicate n-grams.

    Sorting a text's n-grams makes duplicates adjacent. Each step gets its own column because an
    expression inside a lambda would be re-evaluated for every element.
    """
    words = F.col("words")
    ngrams = F.col("windows")
    sorted_ngrams = F.col("ordered")

    def build_ngram(word: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[index + offset] for offset in range(1, WINDOW_WORDS))
        )

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_ngram, next_ngram = (
            F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

    def get_positions(entry: Column) -> Column:
        return F.sequence(entry["start"], entry["start"] + (WINDOW_WORDS - 1))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, index: make_struct(window=ngram, start=index)
    )
    has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
    positions = F.array_distinct(
        F.flatten(F.transform(F.filter(sorted_ngrams, is_duplicate), get_positions))
    )
    return (
        df.withColumn("windows", F.transform(first_words, build_ngram))
        .withColumn("ordered", F.when(has_duplicates, F.sort_array(indexed_ngrams)))
        .withColumn("n_repeat_words", F.coalesce(F.array_size(positions), F.lit(0)))
    )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Compute metrics for each input row without a shuffle. All counts are 0 for null or empty text."""

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    tokenized = select_texts(documents).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_letters": length_without(r"[^\p{L}\p{M}]+"),
        "n_capitals": length_without(r"\P{Lu}+"),
        "n_insults": F.regexp_count(
            "text", F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b")
        ),
    }
    return _with_repeated_words(tokenized).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def write_ledger(documents: DataFrame, path: str) -> DataFrame:
    """Evaluate every rule, write the metrics and ``failure_bits`` to a new path and read them back.

    Each input row gets its own entry, including duplicates. Null and empty texts fail only
    ``TOO_SHORT``. Texts are processed in full, in ``O(n log n)`` time. Empty input produces an
    empty ledger.
    """
    bits = (
        F.when(failed, rule.value).otherwise(0)
        for rule, failed in _failure_conditions().items()
    )
    ledger = compute_quality_metrics(documents).withColumn(
        "failure_bits", reduce(operator.add, bits).cast("long")
    )
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def _failed_bits(rules: Rule) -> Column:
    return F.col("failure_bits").bitwiseAND(rules.value)


def passes_policy(version: int) -> Column:
    """Return whether a ledger entry passes every rule in the given policy version."""
    return _failed_bits(POLICIES[version]) == 0


def apply_policy(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add ``kept``, ``policy`` and ``failed_rules``, the enforced rules that a document fails."""
    enforced_rules = [rule for rule in Rule if rule in POLICIES[version]]
    failed_names = (
        F.when(_failed_bits(rule) != 0, rule.name.lower()) for rule in enforced_rules
    )
    return ledger.withColumns(
        {
            "kept": passes_policy(version),
            "policy": F.lit(version),
            "failed_rules": F.concat_ws(",", *failed_names),
        }
    )


def compute_rule_ablations(ledger: DataFrame) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger returns no rows.

    ``kept`` counts the documents that pass the policy, and ``failing`` counts those that fail the
    rule. ``regained`` and ``regained_words`` count the additional documents and words that the
    policy would keep without the rule.
    """
    # At most one row for each combination of bits.
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        make_struct(
            policy=version,
            rule=rule.name.lower(),
            bit=rule.value,
            failed=_failed_bits(rules),
        )
        for version, rules in POLICIES.items()
        for rule in Rule
        if rule in rules
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    failed_bits = F.col("failed")
    rule_bit = F.col("bit")
    return (
        bitmask_counts.select("documents", "words", explode_records(ablations))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", failed_bits == 0).alias("kept"),
            sum_if("documents", failed_bits.bitwiseAND(rule_bit) != 0).alias("failing"),
            sum_if("documents", failed_bits == rule_bit).alias("regained"),
            sum_if("words", failed_bits == rule_bit).alias("regained_words"),
        )
    )
