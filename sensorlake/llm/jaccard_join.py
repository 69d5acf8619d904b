"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

Identical texts are deduplicated before the search. An LSH forest generates candidates, which are
verified by exact similarity. Pairs are never materialized as rows: texts that share LSH nodes are
grouped into *blocks* of bounded size, and two blocks that share a node form a *tile*. One task
verifies each tile as a similarity matrix and emits each text's link count and a representative of
its connected component. Texts in the *core* of a large group of near-duplicates need no tiles
among themselves, so the cost of a core is linear in its size.

Texts and shingles are identified by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.columns import pack_payload, document_sort_key, unpack_payload
from sensorlake.llm.components import connected_components, find_local_roots
from sensorlake.llm.crowd_cores import find_core_links
from sensorlake.llm.lsh_forest import LshForest
from sensorlake.llm.shingles import jaccard_matrix
from sensorlake.llm.text_arrays import limit_arrow_batch_size
from sensorlake.session import checkpoint, register_pickle_by_value, stage_as_parquet
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

_LINKS_SCHEMA = "key long, links long, anchor long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity threshold and the candidate search.

    A block holds about ``block_texts`` texts or ``block_bytes`` of text, whichever limit is reached
    first. Candidate groups of at least ``core_blocks`` blocks are searched for a core, which costs
    an extra pass over the texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    forest: LshForest = LshForest()
    block_texts: int = 1024
    block_bytes: int = 2**22
    core_blocks: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "threshold must lie in (0, 1] and a shingle must have a word"
            )


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _get_distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``signature``, ``bytes``, ``copies`` and smallest ``doc_id`` per text ``key``."""
    limit_arrow_batch_size(docs.sparkSession)
    signatures = docs.select(
        "doc_id",
        _text_key().alias("key"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
        config.forest.signature(F.col("text"), config.shingle_words).alias("signature"),
    )
    return checkpoint(
        signatures.groupBy("key", "bytes", "signature").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
        )
    )


def _assign_candidate_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a candidate group (``crowd``) to each text that shares an LSH node with another.

    Texts are grouped by the smallest key found in any of their nodes. Each row also has the text's
    ``copies``, its shared ``nodes`` and the number of ``blocks`` in its group.
    """
    members = checkpoint(config.forest.nodes(texts, config.threshold))
    node_min_keys = (
        members.groupBy("node")
        .agg(F.min("key").alias("leader"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
        .drop("size")
    )
    weight = F.greatest(
        F.col("bytes"), F.lit(-(-config.block_bytes // config.block_texts))
    )
    candidates = checkpoint(
        lookup_join(members, node_min_keys, ["node"])
        .groupBy("key")
        .agg(F.min("leader").alias("crowd"), F.collect_list("node").alias("nodes"))
        .join(texts.select("key", "copies", weight.alias("load")), "key")
    )
    large_groups = (
        candidates.groupBy("crowd")
        .agg(F.ceil(F.sum("load") / config.block_bytes).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    return (
        lookup_join(candidates, large_groups, ["crowd"], "left")
        .fillna({"blocks": 1})
        .drop("load")
    )


def _join_text(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    keyed_texts = docs.select(_text_key().alias("key"), "text")
    return lookup_join(keyed_texts, keys_df, ["key"]).dropDuplicates(["key"])


def _find_links_in_cores(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Run ``find_core_links`` on large groups, sampling each one's first block (``on_panel``)."""
    large_groups = candidates.where(F.col("blocks") >= config.core_blocks).select(
        "key", "crowd", "copies", (F.pmod("key", "blocks") == 0).alias("on_panel")
    )
    if large_groups.isEmpty():
        return large_groups.select(
            "key", F.lit(0).alias("links"), F.col("key").alias("anchor")
        ).limit(0)
    texts = stage_as_parquet(_join_text(large_groups, docs), "crowds")
    return find_core_links(texts, config.threshold, config.shingle_words)


def _find_comparison_partners(
    candidates: DataFrame, core_links: DataFrame
) -> DataFrame:
    """Return each text's comparison unit (``party``) and the units to compare it to (``partners``).

    A unit is either a single block or an entire core, which may span several blocks. A text's
    partners are the units it shares an LSH node with, including its own unless that is a core.
    """
    is_core = F.col("anchor").isNotNull()
    unit = F.struct(
        F.xxhash64(
            "crowd", F.when(is_core, -1).otherwise(F.pmod("key", "blocks"))
        ).alias("id"),
        F.when(is_core, F.col("blocks")).otherwise(1).alias("blocks"),
    )
    members = (
        lookup_join(candidates, core_links.select("key", "anchor"), ["key"], "left")
        .withColumns({"is_core": is_core, "party": unit})
        .select("key", "copies", "is_core", "party", F.explode("nodes").alias("node"))
    )
    units_by_node = members.groupBy("node").agg(F.collect_set("party").alias("present"))
    candidate_units = F.array_distinct(F.flatten(F.collect_set("present")))
    partners = F.filter(
        "met", lambda other: ~F.col("is_core") | (other != F.col("party"))
    )
    return (
        lookup_join(members, units_by_node, ["node"])
        .groupBy("key", "copies", "is_core", "party")
        .agg(candidate_units.alias("met"))
        .select("key", "copies", "party", partners.alias("partners"))
        .where(F.size("partners") > 0)
    )


def _tiles(docs: DataFrame, partners: DataFrame) -> DataFrame:
    """Replicate each text to every tile that needs it, keyed by ``first`` and ``second`` block."""
    block_id = F.xxhash64("party.id", F.pmod("key", "party.blocks"))
    partner_block_id = F.xxhash64("partner.id", "number")
    return (
        _join_text(partners, docs)
        .withColumn("partner", F.explode("partners"))
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1))
        )
        .select(
            F.least(block_id, partner_block_id).alias("first"),
            F.greatest(block_id, partner_block_id).alias("second"),
            (block_id > partner_block_id).alias("is_second"),
            "key",
            "copies",
            "text",
        )
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float, shingle_words: int
) -> np.ndarray:
    """Return the index pairs of similar rows. The tile must be sorted by ``is_second``."""
    num_rows = len(tile)
    split = len(tile) - pc.sum(tile["is_second"]).as_py()
    texts = tile["text"].combine_chunks().fill_null("")
    if tile["first"][0] == tile["second"][0]:
        intra_block_scores = jaccard_matrix(
            texts, slice(num_rows), slice(num_rows), shingle_words
        )
        return np.argwhere(np.triu(intra_block_scores >= threshold, 1))
    if split in (0, num_rows):
        return np.zeros((0, 2), np.int64)
    cross_block_scores = jaccard_matrix(
        texts, slice(split), slice(split, num_rows), shingle_words
    )
    return np.argwhere(cross_block_scores >= threshold) + [0, split]


def _verify_tile(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Return each linked text's ``links`` count and component root (``anchor``) within a tile."""
    tile, num_rows = tile.sort_by("is_second"), len(tile)
    left, right = _find_similar_pairs(tile, threshold, shingle_words).T
    keys = tile["key"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(left, copies[right], num_rows) + np.bincount(
        right, copies[left], num_rows
    )
    sorted_keys, rank = np.unique(keys, return_inverse=True)
    roots = sorted_keys[find_local_roots(num_rows, rank[left], rank[right])[rank]]
    result = pa.table({"key": keys, "links": links.astype(np.int64), "anchor": roots})
    return result.filter(links > 0)


def _compute_verified_links(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Union the links from all cores and tiles. No pair is counted twice, so counts can be summed."""
    threshold = config.threshold
    shingle_words = config.shingle_words
    candidates = _assign_candidate_groups(texts, config)
    core_links = _find_links_in_cores(docs, candidates, config)
    tile_links = (
        _tiles(docs, _find_comparison_partners(candidates, core_links))
        .groupBy("first", "second")
        .applyInArrow(
            lambda tile: _verify_tile(tile, threshold, shingle_words), _LINKS_SCHEMA
        )
    )
    return checkpoint(tile_links.unionByName(core_links))


def _compute_duplicate_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``n_links`` and the cluster's ``first`` document per duplicated or linked ``key``."""
    texts = _get_distinct_texts(docs, config)
    verified_links = _compute_verified_links(docs, texts, config)
    roots = connected_components(verified_links.select("key", "anchor")).toDF(
        "key", "root"
    )
    combined = (
        texts.select("key", "doc_id", (F.col("copies") - 1).alias("links"))
        .unionByName(verified_links.select("key", "links"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
    )
    linked_texts = checkpoint(
        combined.groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("links").alias("n_links"),
            F.coalesce(F.min("root"), "key").alias("root"),
        )
        .where(F.col("n_links") > 0)
    )
    member = F.struct(document_sort_key().alias("doc_order"), "doc_id", "key")
    representatives = linked_texts.groupBy("root").agg(F.min(member).alias("first"))
    return lookup_join(linked_texts, representatives, ["root"]).select(
        "key", "n_links", "first"
    )


def _with_duplicate_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    keyed_docs = pack_payload(docs, key=_text_key(), doc_id=F.col("doc_id"))
    return lookup_join(
        keyed_docs, _compute_duplicate_clusters(docs, config), ["key"], "left"
    )


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add each row's number of similar rows (``n_links``) and duplicate cluster (``class_id``).

    Two rows are linked if the Jaccard similarity of their full texts' shingle sets meets the
    threshold. A cluster is a connected component, identified by its smallest ``doc_id``, or null if
    it has none. Every row counts as a document, so identical texts and duplicate rows are linked to
    each other. Texts shorter than one shingle are linked only to texts with the same words. Null,
    empty and blank texts form a single cluster.
    """
    return unpack_payload(
        _with_duplicate_clusters(docs, config),
        class_id=F.coalesce("first.doc_id", "doc_id"),
        n_links=F.coalesce("n_links", F.lit(0)),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` cluster.

    Ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    clustered = _with_duplicate_clusters(docs, config)
    first = F.col("first")
    is_first = (F.col("key") == first["key"]) & F.col("doc_id").eqNullSafe(
        first["doc_id"]
    )
    # Most documents have no links and bypass the deduplication shuffle.
    singletons = clustered.where(first.isNull())
    representatives = clustered.where(is_first).dropDuplicates(["key"])
    return unpack_payload(singletons.unionByName(representatives))
