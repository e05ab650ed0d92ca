"""Cluster near-duplicates using ProbMinHash, LSH, exact verification and connected components.

Texts whose signatures match in a band share a bucket. Candidate pairs are never materialized, since
one bucket may hold a third of the corpus. Instead, candidates are grouped into tiles of bounded
size, where a task verifies them and keeps only the edges that merge two clusters:

1. Exact duplicates are collapsed. Each remaining candidate is assigned to a tile by its `home`, the
   lowest id in any of its buckets. A skewed `home` is split across many tiles, and the bucket
   leaders are replicated to all of them, so a large set of near-duplicates merges at linear cost.
2. If a bucket still holds texts that are in different clusters and have not been compared, their
   blocks are compared. A large cluster gets dedicated blocks, which are never paired together.

Any two texts in a bucket are therefore either compared or already known to be in the same cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from propenso.functions.sql import is_in
from propenso.llm import minhash
from propenso.llm.components import connected_components
from propenso.llm.frames import (
    salted_left_join,
    find_skewed_keys,
    iter_key_groups,
    staged,
    join_texts,
)
from propenso.llm.text import iter_chunks
from propenso.runtime import aggregate

_SKETCH_SCHEMA = "doc_id long, digest binary, weight long, buckets array<long>"
_SIGNATURE_BATCH_SIZE = 96
# Minimum weight of a text, which bounds the number of texts per block.
_MIN_WEIGHT = 256
_SHARE_MEMBERS = 20_000
_MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their `width`-word shingles is at least
    `threshold`. With 40 `bands` of 7 `rows`, fewer than one in 10,000 pairs at exactly 0.8 share no
    bucket. Each block holds texts with about `block_shingles` shingles in total.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 7
    block_shingles: int = 150_000

    @classmethod
    def reaching(
        cls, threshold: float, width: int = 5, max_miss_rate: float = 1e-4
    ) -> "Similarity":
        """Choose banding with a false negative rate of at most `max_miss_rate` at `threshold`.

        Uses the longest bands that still match such a pair 20% of the time, which requires about
        40 bands.
        """
        if not (0 < threshold < 1 and 0 < max_miss_rate < 1):
            raise ValueError(
                "the threshold and the missed share must lie between 0 and 1"
            )
        rows = min(max(int(math.log(0.2, threshold)), 1), _MAX_BAND_ROWS)
        return cls(
            width,
            threshold,
            math.ceil(math.log(max_miss_rate, 1 - threshold**rows)),
            rows,
        )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the lowest id in its connected component.

    `kept` is true for the document with that id. A text shorter than one shingle matches only texts
    with the same words, and a text that is null or has no words matches nothing. Rows with the same
    id count as one document, rows with a null id are dropped, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sketches = staged(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, similarity), _SKETCH_SCHEMA
        )
    )
    total = sketches.count()
    exact_duplicates = staged(_find_exact_duplicates(sketches, total))
    candidates = staged(
        join_texts(staged(_find_lsh_candidates(sketches, total)), texts)
    )
    count = candidates.count()

    initial_blocks = candidates.drop("text").withColumn("crowd", col("home"))
    initial_blocks = staged(_assign_blocks(initial_blocks, similarity, count))
    initial_tiles = initial_blocks.selectExpr(
        "explode(array_append(leaders, doc_id)) AS doc_id", "block AS tile"
    )
    edges = exact_duplicates.selectExpr("doc_id AS node", "original AS other")
    edges = edges.union(_verify(initial_tiles, candidates, similarity))
    components = connected_components(edges)

    pending_tiles = staged(
        _find_pending_comparisons(initial_blocks, components, similarity, count)
    )
    if not pending_tiles.isEmpty():
        components = connected_components(
            edges.union(_verify(pending_tiles, candidates, similarity))
        )

    min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
    labels = salted_left_join(components, min_ids, "component", total).selectExpr(
        "node AS doc_id", "lowest"
    )
    all_docs = texts.select("doc_id").distinct().join(labels, "doc_id", "left")
    return all_docs.selectExpr(
        "doc_id", "coalesce(lowest, doc_id) AS class_id", "class_id = doc_id AS kept"
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingled = minhash.shingle(chunk["text"], similarity.width)
        nonempty_indices = [i for i, text in enumerate(shingled) if len(text.hashes)]
        for batch_start in range(0, len(nonempty_indices), _SIGNATURE_BATCH_SIZE):
            indices = nonempty_indices[
                batch_start : batch_start + _SIGNATURE_BATCH_SIZE
            ]
            texts = [shingled[i] for i in indices]
            signatures = minhash.compute_signatures(
                texts, similarity.bands * similarity.rows
            )
            contents = (text.hashes.tobytes() + text.counts.tobytes() for text in texts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(indices),
                    "digest": list(map(xxhash.xxh3_128_digest, contents)),
                    "weight": [max(len(text.hashes), _MIN_WEIGHT) for text in texts],
                    "buckets": list(
                        minhash.compute_band_keys(signatures, similarity.bands)
                    ),
                }
            )


def _find_exact_duplicates(sketches: DataFrame, total: int) -> DataFrame:
    """Return documents whose shingles are identical to those of an `original` with a lower id."""
    digests = sketches.selectExpr("doc_id", "hex(digest) AS content")
    groups = aggregate(digests, ["content"], original="min(doc_id)", size="count(*)")
    duplicates = salted_left_join(digests, groups.filter("size > 1"), "content", total)
    return duplicates.filter("original < doc_id").select("doc_id", "original")


def _find_lsh_candidates(sketches: DataFrame, total: int) -> DataFrame:
    """Return the deduplicated documents that share LSH `buckets`.

    `leaders` holds the lowest id in each of a document's buckets, and `home` is the lowest leader.
    Skewed buckets are salted to avoid overloading a task, with one leader per salted partition.
    """
    originals = aggregate(
        sketches,
        ["digest"],
        doc_id="min(doc_id)",
        weight="first(weight)",
        buckets="first(buckets)",
    )
    members = originals.select("doc_id", "weight", explode("buckets").alias("bucket"))
    is_skewed = expr(is_in("bucket", find_skewed_keys(members, "bucket", total)))
    salt = pmod(xxhash64("bucket", "doc_id"), lit(total // _SHARE_MEMBERS + 1))
    window = Window.partitionBy("bucket", when(is_skewed, salt))
    with_leaders = members.withColumns(
        {"leader": F.min("doc_id").over(window), "n": F.count("*").over(window)}
    )
    return (
        with_leaders.filter(is_skewed | (col("n") > 1))
        .groupBy("doc_id")
        .agg(
            F.max("weight").alias("weight"),
            F.min("leader").alias("home"),
            collect_set("leader").alias("leaders"),
            collect_set("bucket").alias("buckets"),
        )
    )


def _assign_blocks(rows: DataFrame, similarity: Similarity, count: int) -> DataFrame:
    """Add `parts`, the number of blocks per `crowd` group, and hash each row into a `block`."""
    num_blocks = ceil(F.sum("weight") / similarity.block_shingles).alias("parts")
    with_block_counts = salted_left_join(
        rows, rows.groupBy("crowd").agg(num_blocks), "crowd", count
    )
    return with_block_counts.withColumn(
        "block", expr("xxhash64(crowd, pmod(xxhash64(doc_id), parts))")
    )


def _find_pending_comparisons(
    initial_blocks: DataFrame, classes: DataFrame, similarity: Similarity, count: int
) -> DataFrame:
    """Return the (`doc_id`, `tile`) assignments needed to compare unresolved pairs in a bucket."""
    labeled = initial_blocks.selectExpr(
        "doc_id", "weight", "home", "buckets", "block AS met"
    )
    labeled = labeled.join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.withColumn("class", coalesce("component", "doc_id")).drop(
        "component"
    )
    is_large = (F.sum("weight") > similarity.block_shingles).alias("large")
    labeled = salted_left_join(
        labeled, labeled.groupBy("class").agg(is_large), "class", count
    )
    regrouped = labeled.withColumn(
        "crowd", expr("xxhash64(large, if(large, class, home))")
    )
    members = staged(_assign_blocks(regrouped, similarity, count))
    members = members.withColumn("bucket", explode("buckets"))

    # Null unless all of the group's members in the bucket have the same value.
    single_value_aggs = {
        f"sole_{c}": f"if(min({c}) = max({c}), min({c}), NULL)"
        for c in ("class", "met")
    }
    bucket_groups = aggregate(
        members, ["bucket", "crowd", "parts"], **single_value_aggs
    )
    bucket_docs = members.select("doc_id", "block", "class", "met", "bucket")
    doc_group_pairs = salted_left_join(bucket_docs, bucket_groups, "bucket", count)
    unresolved = doc_group_pairs.filter(
        "NOT (class <=> sole_class OR met <=> sole_met)"
    )
    target_groups = unresolved.select("doc_id", "block", "crowd", "parts").distinct()
    target_blocks = target_groups.selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    )
    target_blocks = target_blocks.withColumn("other", xxhash64("crowd", "part"))
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    return target_blocks.select("doc_id", tile.alias("tile"))


def _verify(
    visits: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Partition candidates by tile, verify them, and materialize each tile's spanning edges."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in iter_key_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            texts = minhash.shingle(tile["text"], similarity.width)
            if pairs := _find_spanning_edges(texts, similarity.threshold):
                endpoints = tile["doc_id"].to_numpy()[pairs]
                yield pa.record_batch(
                    {"node": endpoints[:, 0], "other": endpoints[:, 1]}
                )

    tile_texts = visits.distinct().join(candidates.select("doc_id", "text"), "doc_id")
    tiles = tile_texts.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return staged(tiles.mapInArrow(verify_tiles, "node long, other long"))


def _find_spanning_edges(
    texts: list[minhash.Shingles], threshold: float
) -> list[tuple[int, int]]:
    nonempty_indices = [i for i, text in enumerate(texts) if len(text.hashes)]
    if len(nonempty_indices) < 2:
        return []
    texts = [texts[i] for i in nonempty_indices]
    candidate_mask = np.triu(minhash.prefilter_pairs(texts, threshold), 1)
    labels, edges = np.arange(len(texts)), []
    for left in np.flatnonzero(candidate_mask.any(axis=1)):
        for right in np.flatnonzero(candidate_mask[left] & (labels != labels[left])):
            if labels[right] == labels[left]:
                continue
            if (
                minhash.probability_jaccard(texts[left], texts[right])
                >= threshold - 1e-12
            ):
                labels[labels == labels[right]] = labels[left]
                edges.append((nonempty_indices[left], nonempty_indices[right]))
    return edges
