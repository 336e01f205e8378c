"""License detection by hashing normalized text.

Documents and known license texts are normalized the same way and joined on their SHA-256 digests.
Matching the full text detects license files, while matching each paragraph and line detects notices
embedded in other content. Matching is exact after normalization, so a changed word prevents a match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.license_catalog import KIND_BY_LICENSE, iter_license_texts
from tallyguard.llm.words import select_texts
from tallyguard.operators.lookup import lookup_join
from tallyguard.sources import files
from tallyguard.sources.scratch import materialize

# Ordered from least to most restrictive.
LICENSE_KINDS = ("permissive", "copyleft", "restricted")

# Maps spellings and word stems that are equivalent in a license to their canonical form.
_EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line and an optional "all rights reserved" line directly below it. Requiring a
# symbol, year or placeholder avoids matching a wrapped sentence that starts with "copyright notice".
_COPYRIGHT_LINE = (
    r"(?m)^[ \t#*/;%!<>-]*+(?:copyright[ \t:]*+(?:\(c\)|[©\d\[<{])|©|\(c\)[ \t]*+\d{4}).*"
    r"(?:\r?\n[ \t#*/;%!<>-]*+all rights reserved\.?[ \t]*+$)?"
)


def normalize_license_text(text: Column) -> Column:
    """Lowercase text, standardize spellings and strip copyright lines, punctuation and spaces."""
    normalized = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for variant, canonical in _EQUIVALENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def _digest(canonical: Column) -> Column:
    return F.sha2(F.replace(canonical, F.lit("\n"), F.lit("")), 256)


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in license texts with columns ``license, kind, text``."""
    columns = [list(column) for column in zip(*iter_license_texts())]
    return spark.createDataFrame(pa.table(columns, names=["license", "kind", "text"]))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder of full license texts, named like ``GPL-3.0`` or ``GPL-3.0.txt``.

    ``kind`` is null for licenses that are not in the built-in catalog.
    """
    files.require_exists(spark, folder, "folder of licence texts")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    kind_map = F.create_map(
        *(F.lit(item) for pair in KIND_BY_LICENSE.items() for item in pair)
    )
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        license_id.alias("license"),
        kind_map[license_id].alias("kind"),
        F.col("value").alias("text"),
    )


def _known_digests(catalog: DataFrame) -> DataFrame:
    """Aggregate the catalog to one row per digest, since several licenses may share a text."""
    digests = catalog.withColumn(
        "digest", _digest(normalize_license_text(F.col("text")))
    )
    strictness = F.array_position(F.lit(list(LICENSE_KINDS)), F.col("kind"))
    return (
        digests.filter(
            (F.col("digest") != _digest(F.lit(""))) & F.col("license").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.collect_set("license").alias("licenses"),
            F.max(strictness).alias("strictness"),
        )
    )


def _candidate_digests(documents: DataFrame) -> DataFrame:
    """Hash each document's full text and its distinct paragraphs and lines."""
    canonical = F.col("canonical")
    segments = F.concat(
        F.array(canonical), F.split(canonical, "\n\n"), F.split(canonical, "\n")
    )
    return (
        select_texts(documents)
        .select("doc_id", normalize_license_text(F.col("text")).alias("canonical"))
        .select(
            "doc_id",
            F.posexplode_outer(F.array_distinct(segments)).alias("place", "unit"),
        )
        .withColumns({"whole": F.col("place") == 0, "digest": _digest(F.col("unit"))})
        .drop("place", "unit")
    )


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with the licenses detected in its text.

    ``licenses`` is the sorted list of matches, and ``kind`` is the most restrictive of their
    :data:`LICENSE_KINDS`. ``is_license_text`` is true if the full text matches a catalog entry, and
    ``digest`` is the hash of the full text. Unmatched texts, including null or empty ones, have no
    licenses and a null kind. Rows with the same ID are aggregated. Empty input returns no rows.

    Args:
        catalog: A ``license, kind, text`` table of any size. Defaults to :func:`standard_catalog`.
    """
    candidates = _candidate_digests(documents)
    if catalog is None:
        # The built-in catalog has only a few thousand digests, so it is safe to broadcast.
        catalog_digests = F.broadcast(
            _known_digests(standard_catalog(documents.sparkSession))
        )
        joined = candidates.join(catalog_digests, "digest", "left")
    else:
        catalog_digests = materialize(_known_digests(catalog), "license-digests")
        joined = lookup_join(candidates, catalog_digests, "digest", salt_by="doc_id")
    is_match = F.col("licenses").isNotNull()
    is_full_text = F.col("whole")
    return (
        joined.filter(is_match | is_full_text)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses")))).alias(
                "licenses"
            ),
            F.get(
                F.lit(list(LICENSE_KINDS)), F.max("strictness").cast("int") - 1
            ).alias("kind"),
            F.bool_or(is_match & is_full_text).alias("is_license_text"),
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
        )
    )
