"""Near-duplicate detection using SimHash (Charikar, 2002) and a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance ``max_distance`` share a bit-flipped variant halfway between them. Each
distinct fingerprint is exploded into its variants, which serve as join keys, and matches are verified and linked.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import segment_ids
from riskframe.llm.batches import apply_kernel, text_of
from riskframe.llm.components import connected_components
from riskframe.llm.frames import join_lookup, estimate_num_partitions
from riskframe.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS = 64
_VARIANTS_PER_PARTITION = 8_000_000


def add_simhash(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a long ``fingerprint`` column whose bits are those set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted. A text shorter
    than ``shingle_words`` words forms a single shingle. Null texts and texts with no words get fingerprint zero.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        return np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            _majority_bits(
                [
                    hash_shingles(text)
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ]
            )
        ]

    return apply_kernel(
        docs, text_of(text_col), compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct, verified ``(fingerprint, hub)`` edges connecting all fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be deduplicated. This bounds the rows per variant by the size of a Hamming ball, however many
    duplicates the corpus contains. Each fingerprint links to one hub per variant: the smallest fingerprint whose inner
    ball (radius ``max_distance // 2``) contains that variant. The hub is within ``max_distance`` of every fingerprint
    sharing the variant, so these star graphs produce the same connected components as linking all pairs.
    """
    radius = max_distance // 2
    variants_per_row = math.comb(_BITS + radius, radius) + max_distance % 2 * math.comb(
        _BITS // 2, radius + 1
    )
    n_partitions = estimate_num_partitions(
        fingerprints, fingerprints.count() * variants_per_row, _VARIANTS_PER_PARTITION
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )

    def explode_variants(masks: Column) -> DataFrame:
        exploded = repartitioned.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.selectExpr(
            "fingerprint ^ mask AS variant", "fingerprint"
        ).repartition(n_partitions, "variant")

    inner_masks = F.concat(
        *(
            _bit_combinations(F.lit(-1).cast("long"), n_bits)
            for n_bits in range(radius + 1)
        )
    )
    # An odd distance has no exact midpoint, but one fingerprint of the pair has most of the differing bits set and can
    # reach the other's inner ball by clearing radius + 1 bits. At distance 3, that is about a quarter of all 2-bit flips.
    probe_masks = (
        F.concat(inner_masks, _bit_combinations(F.col("fingerprint"), radius + 1))
        if max_distance % 2
        else inner_masks
    )
    hubs = (
        explode_variants(inner_masks)
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    candidate_pairs = explode_variants(probe_masks).join(
        hubs.hint("shuffle_hash"), "variant"
    )
    verified_pairs = candidate_pairs.filter(
        F.bit_count(F.expr("fingerprint ^ hub")).between(1, max_distance)
    )
    return verified_pairs.select("fingerprint", "hub").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return one ``(id, fingerprint, component_id)`` row per input row.

    ``component_id`` is the smallest id in the connected component. Null and empty texts get fingerprint zero and are
    matched like any other. Duplicate rows are preserved. Rows with a null id are clustered too, but ``component_id``
    is null only if every id in the cluster is null. Other columns are dropped, and empty input returns no rows.
    """
    texts = docs.select(F.col(id_col).alias("member"), F.col(text_col).alias("text"))
    fingerprints = materialize(add_simhash(texts, "text", shingle_words).drop("text"))
    clustered = _with_cluster_leaders(fingerprints, max_distance)
    return clustered.select(
        F.col("member").alias(id_col),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``near_duplicate_groups`` cluster, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text. If several rows have
    the same id and text, only one is kept.
    """
    row_key = F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("hash"),
    )
    texts = docs.select(row_key.alias("member"), F.col(text_col).alias("text"))
    fingerprints = materialize(add_simhash(texts, "text", shingle_words).drop("text"))
    member_counts = (
        _with_cluster_leaders(fingerprints, max_distance)
        .groupBy("member", "leader")
        .count()
    )
    duplicates = member_counts.filter("member != leader OR count > 1").selectExpr(
        "member", "member = leader AS leads"
    )

    keyed_rows = docs.select(row_key.alias("member"), F.struct("*").alias("row"))
    flagged_rows = join_lookup(
        keyed_rows, materialize(duplicates), "member", F.spark_partition_id()
    )
    unique_leaders = flagged_rows.filter("leads IS NULL")
    if duplicates.filter("leads").isEmpty():
        return unique_leaders.select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("member").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated_leaders = (
        flagged_rows.filter("leads").withColumn("place", row_number).filter("place = 1")
    )
    return unique_leaders.select("row.*").union(deduplicated_leaders.select("row.*"))


def _with_cluster_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the smallest member of each component, to materialized ``(member, fingerprint)`` rows."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_near_duplicate_links(distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = join_lookup(distinct, roots, "fingerprint", "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    clusters = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("n")
    )
    leaders = materialize(clusters.filter("n > 1").drop("n"))
    members = join_lookup(fingerprints, roots, "fingerprint", "member").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_leaders = join_lookup(members, leaders, "root", "member")
    return with_leaders.select(
        "member", "fingerprint", F.coalesce("leader", "member").alias("leader")
    )


def _bit_combinations(allowed_bits: Column, n_bits: int) -> Column:
    """Return an array of all masks formed by choosing ``n_bits`` of the bits set in ``allowed_bits``."""
    all_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), position) for position in range(_BITS))
    )
    sign_bit = F.lit(-(2**63))

    def build_masks(bits: Column) -> Column:
        def with_higher_bit(mask: Column) -> Column:
            higher_bits = F.filter(
                bits, lambda bit: bit.bitwiseXOR(sign_bit) > mask.bitwiseXOR(sign_bit)
            )
            return F.transform(higher_bits, lambda bit: bit.bitwiseOR(mask))

        masks = F.array(F.lit(0).cast("long"))
        for _ in range(n_bits):
            masks = F.flatten(F.transform(masks, with_higher_bit))
        return masks

    # Wrap in a single-element array so the filter is evaluated once per row instead of once per mask.
    return F.transform(
        F.array(F.filter(all_bits, lambda bit: bit.bitwiseAND(allowed_bits) != 0)),
        build_masks,
    )[0]


def _majority_bits(hashes_by_text: list[np.ndarray]) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using per-byte histograms to count set bits."""
    counts = np.array([len(hashes) for hashes in hashes_by_text])
    bin_offsets = segment_ids(counts) * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in np.concatenate(hashes_by_text).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
