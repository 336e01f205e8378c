"""Near-duplicate detection with HyperMinHash.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Split the registers into LSH bands. Documents that share a band form a bucket. Buckets are merged
   into clusters by their hub, the member with the most band collisions.
3. Hash-partition each cluster into blocks of bounded size and replicate the hub to every block.
   Within a block, estimate the similarity of pairs that share a band from their registers, then
   verify it on their full shingle sets.
4. In multi-block clusters, compare members that are not connected to the hub against the other
   blocks. An exact overlap bound first prunes members with too many unique shingles.

Buckets are never capped, each task holds at most two blocks, and pairs are never materialized: a
task returns one row per document. Only step 4 can be quadratic, in the documents left after pruning.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.records import make_struct, union_all
from tallyguard.llm.components import label_components
from tallyguard.llm.hyperminhash import REGISTER_DTYPE, Banding
from tallyguard.llm.selection import document_key, semi_join_ids, anti_join_ids
from tallyguard.llm.similarity import (
    ROOT_SCHEMA,
    SHINGLE_SCHEMA,
    SKETCH_SCHEMA,
    Similarity,
)
from tallyguard.llm.tasks import map_text_batches
from tallyguard.llm.words import WORD_PATTERN, select_texts
from tallyguard.operators.lookup import lookup_join
from tallyguard.session import get_shuffle_partitions
from tallyguard.sources.scratch import ScratchSpace, materialize, scratch_space

# Per-document overhead added to the text size, which bounds the number of documents in a block.
_ROW_BYTES = 8 << 10


def _candidates(
    sketches: DataFrame, texts: DataFrame, banding: Banding, scratch: ScratchSpace
) -> DataFrame:
    """Return documents that share a bucket, with each shared bucket's minimum ID in ``leaders``."""
    band_bytes = banding.rows * REGISTER_DTYPE.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(banding.bands)
    ]
    bands = sketches.select("doc_id", F.explode(F.array(*bucket_keys)).alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = scratch.keep(buckets.filter(F.col("n") > 1))
    members = scratch.keep(
        lookup_join(bands, shared_buckets, "bucket", salt_by="doc_id", how="inner")
        .groupBy("doc_id")
        .agg(F.collect_set("leader").alias("leaders"), F.sum("n").alias("centrality"))
    )
    weight = F.octet_length("text").cast("long") + _ROW_BYTES
    texts = texts.filter(F.col("text").rlike(WORD_PATTERN))
    sketches, texts = (
        semi_join_ids(df, members).dropDuplicates(["doc_id"])
        for df in (sketches, texts)
    )
    return (
        members.join(sketches, "doc_id")
        .join(texts, "doc_id")
        .withColumn("weight", weight)
    )


def _build_candidate_clusters(
    candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``hub, doc_id, weight, n_shingles``. Each bucket is fully contained in its hub's cluster."""
    exploded = candidates.select(
        "doc_id",
        "weight",
        "n_shingles",
        "centrality",
        F.explode("leaders").alias("leader"),
    )
    most_central = F.min(make_struct(rank=-F.col("centrality"), id=F.col("doc_id")))[
        "id"
    ]
    hubs = scratch.keep(exploded.groupBy("leader").agg(most_central.alias("hub")))
    members = lookup_join(exploded, hubs, "leader", salt_by="doc_id", how="inner")
    return members.select("hub", "doc_id", "weight", "n_shingles").distinct()


def _hash_to_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _link_within_tiles(
    assignments: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Join texts to the ``hub, tile, block, doc_id, attached`` assignments and compare them per tile."""
    return (
        assignments.select("hub", "tile", "block", "doc_id", "attached")
        .join(candidates.select("doc_id", "registers", "text"), "doc_id")
        # Use a fixed partition count: AQE goes by data size, which greatly understates a tile's cost.
        .repartition(get_shuffle_partitions(assignments.sparkSession), "hub", "tile")
        .groupBy("hub", "tile")
        .applyInArrow(lambda tile: similarity.connect(tile), ROOT_SCHEMA)
    )


def _assign_hub_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign each member to one block of its cluster and replicate the hub to every block."""
    non_hubs = members.filter(F.col("doc_id") != F.col("hub"))
    joined = lookup_join(non_hubs, block_counts, "hub", salt_by="doc_id", how="inner")
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    assignments = union_all(
        [
            joined.select("hub", "doc_id", _hash_to_block("blocks").alias("block")),
            block_counts.select(
                "hub", F.col("hub").alias("doc_id"), block_ids.alias("block")
            ),
        ]
    )
    return assignments.withColumns(
        {"tile": F.col("block"), "attached": F.col("doc_id") == F.col("hub")}
    )


def _filter_by_shingle_overlap(
    members: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep members that share enough shingles with the others to possibly reach the threshold.

    Sets of sizes ``n`` and ``m`` need at least ``t (n + m) / (1 + t)`` shared shingles to reach
    Jaccard similarity ``t``. The first filter bounds ``m`` from below by ``t n``, and the second by
    the size of the smallest remaining set in the cluster.
    """
    texts = candidates.join(members, "doc_id", "left_semi").select("doc_id", "text")
    unique_counts = (
        map_text_batches(texts, similarity.shingles, SHINGLE_SCHEMA)
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    numer, denom = similarity.threshold.as_integer_ratio()
    size = F.col("n_shingles")
    n_shared = size - F.coalesce("private", F.lit(0))
    eligible = scratch.keep(
        members.join(unique_counts, "doc_id", "left").filter(
            n_shared * denom >= size * numer
        )
    )
    min_sizes = eligible.groupBy("hub").agg(F.min(size).alias("smallest"))
    return lookup_join(
        eligible, min_sizes, "hub", salt_by="doc_id", how="inner"
    ).filter(n_shared * (numer + denom) >= (size + F.col("smallest")) * numer)


def _assign_cross_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles that pair each block of unattached members with every block in its cluster.

    Blocks already attached to the hub do not need to be compared with each other.
    """
    is_attached = F.col("attached")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_bytes
        )

    block_counts = members.groupBy("hub").agg(
        count_blocks(~is_attached).alias("strays"),
        count_blocks(is_attached).alias("settled"),
    )
    n_unattached = F.col("strays")
    n_attached = F.col("settled")
    block = F.when(is_attached, n_unattached + _hash_to_block(n_attached)).otherwise(
        _hash_to_block(n_unattached)
    )
    n_pairs = F.when(is_attached, n_unattached).otherwise(n_unattached + n_attached)
    return (
        lookup_join(
            members,
            block_counts.filter(n_unattached > 0),
            "hub",
            salt_by="doc_id",
            how="inner",
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
        .withColumn(
            "tile",
            F.greatest("block", "partner") * n_unattached + F.least("block", "partner"),
        )
    )


def _link_sets(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``doc_id, root`` edges that give the same connected components as all verified pairs."""
    candidates = scratch.keep(_candidates(sketches, texts, similarity.banding, scratch))
    members = scratch.keep(_build_candidate_clusters(candidates, scratch))
    clusters = members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    block_counts, n_multi_block = scratch.keep_measured(
        clusters, F.count_if(F.col("blocks") > 1)
    )
    roots = _link_within_tiles(
        _assign_hub_tiles(members, block_counts), candidates, similarity
    )
    if not n_multi_block:
        return roots

    roots = scratch.keep(roots)
    multi_block_members = scratch.keep(
        lookup_join(
            members,
            block_counts.filter(F.col("blocks") > 1),
            "hub",
            salt_by="doc_id",
            how="left_semi",
        )
        .join(roots, ["hub", "doc_id"])
        .withColumn("attached", F.col("root") == F.col("hub"))
    )
    eligible = scratch.keep(
        _filter_by_shingle_overlap(multi_block_members, candidates, similarity, scratch)
    )
    assignments = _assign_cross_block_tiles(eligible, block_bytes)
    return roots.unionByName(_link_within_tiles(assignments, candidates, similarity))


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 5e-6,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words, including null, has no
    shingles and is never linked. ``component_id`` is the minimum ID in the connected component, and
    that document is marked ``kept``. The threshold is inclusive. Rows with the same ID are treated
    as copies of one document, and rows with a null ID are never linked. Empty input returns no rows.

    Args:
        miss_rate: The LSH false negative rate for pairs at the threshold; it drops sharply above
            the threshold. There are no false positives, as every link is verified on the full texts.
        block_bytes: The average bytes of text per block. Does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and up to 1"
        )
    banding = Banding.for_threshold(threshold, miss_rate)
    similarity = Similarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6), banding
    )
    texts = select_texts(documents)
    with scratch_space(documents.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.keep(
            map_text_batches(texts, similarity.sketch, SKETCH_SCHEMA)
        )
        valid_sketches = sketches.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        digest_groups = valid_sketches.groupBy("set_digest").agg(
            F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
        )
        duplicate_digests = scratch.keep(
            digest_groups.filter(F.col("root") < F.col("last")).drop("last")
        )
        digests = valid_sketches.select("doc_id", "set_digest")
        duplicates = scratch.keep(
            lookup_join(
                digests, duplicate_digests, "set_digest", salt_by="doc_id", how="inner"
            )
            .filter(F.col("doc_id") != F.col("root"))
            .select("doc_id", "root")
        )
        unique_sketches = anti_join_ids(valid_sketches.drop("set_digest"), duplicates)
        edges = (
            union_all(
                [
                    duplicates,
                    _link_sets(
                        unique_sketches, texts, similarity, block_bytes, scratch
                    ),
                ]
            )
            .filter(F.col("doc_id") != F.col("root"))
            .select(F.col("doc_id").alias("node"), F.col("root").alias("other"))
        )
        components = label_components(edges, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        component_id = F.coalesce("group", "doc_id")
        report = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(report, "near-duplicates")


def remove_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component found by :func:`find_near_duplicates`, preserving all columns.

    Rows with the same ID and text are deduplicated. Rows with a null ID are also compared, but one
    is kept only if its component has no row with an ID.
    """
    keyed = documents.withColumn("doc_id", document_key())
    components = find_near_duplicates(
        keyed, shingle_words=shingle_words, threshold=threshold
    )
    row_counts = components.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        row_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    unique_rows = anti_join_ids(documents, duplicate_ids, document_key())
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = semi_join_ids(documents, repeated_ids, document_key())
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))
