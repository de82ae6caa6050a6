"""Exact Jaccard similarity join over word shingles, and grouping of near-duplicate documents.

1. Sketch each text as the size of its shingle set and a prefix of its rarest shingles. Identical sets are linked
   immediately, and only one representative continues to the next stage.
2. Group sets into *tiles*, keyed by one shingle and one pair of size bands. Similar sets share a prefix shingle and
   fall in adjacent bands, so only sets in the same tile are compared (Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection", 2008).
3. Prune pairs with hashed bitmaps, whose bit counts give an upper bound on the overlap (Sandes et al., "Bitmap
   Filter", 2017). Large tiles are split into cells of bounded size, which are distributed across tasks.
4. Verify the remaining pairs by intersecting their sorted shingle arrays. Shingles are compared by 64-bit hashes.

Shingles are case-insensitive for A-Z. A text with fewer words than the shingle width is a single shingle. Null, empty
and blank texts have no shingles and are never linked, nor are rows with a null id. Rows that share an id form one
node, linked through any of their texts. Columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm import resources, shingles
from tallyhouse.llm.bounded import (
    collect_columns,
    join_lookup,
    keep_most_frequent,
    broadcast_per_worker,
    temp_column_name,
)
from tallyhouse.llm.shingles import SimilarityConfig
from tallyhouse.llm.texts import map_texts, or_empty
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.settings import Setting
from tallyhouse.sources.location import OwnedFolder
from tallyhouse.sources.scratch import (
    repartition_for_write,
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

# Approximate number of rows on each side of a cell when a tile is split.
CELL_ROWS = Setting("spark.tallyhouse.jaccardCellRows", 256)
# Maximum number of common shingles to broadcast. They are excluded from prefixes where possible.
COMMON_SHINGLES = Setting("spark.tallyhouse.commonShingles", 1 << 20)
# Maximum number of candidates per set in the first pass. The quota grows 16x with each further pass.
INITIAL_QUOTA = Setting("spark.tallyhouse.jaccardFirstQuota", 16)

_QUOTA_GROWTH = 16


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) for each row of `docs`.

    Pairs that are already connected are never compared, so a very large group of near-duplicates costs about one
    comparison per member. See `_SimilarityJoin.groups`.
    """
    with _open_similarity_join(docs, similarity) as join:
        grouped = _with_component(join.sketches.select("id", "size"), join.groups())
        return materialize(
            grouped.toDF("doc_id", "n_shingles", "component_id"), "groups"
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair as `doc_id`, a larger `other_id` and their `jaccard` similarity.

    Documents with identical sets are paired only with the smallest id among them, which represents them in other pairs.
    """
    with _open_similarity_join(docs, similarity) as join:
        pairs = join.all_links().groupBy(
            least("a", "b").alias("doc_id"), greatest("a", "b").alias("other_id")
        )
        return materialize(pairs.agg(F.max("jaccard").alias("jaccard")), "pairs")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_similarity_groups`, preserving all columns.

    If several rows share that id, the first ordered by text is kept. All rows with a null id are kept.
    """
    join_keys = {"doc_id": col("doc_id")}
    duplicate_ids = (
        groups.dropna()
        .groupBy("doc_id", "component_id")
        .count()
        .where("doc_id <> component_id OR count > 1")
    )
    duplicate_ids = materialize(repartition_for_write(duplicate_ids), "surplus")
    unique_docs = join_lookup(
        docs, duplicate_ids.select("doc_id"), join_keys, "left_anti"
    )
    tied_ids = duplicate_ids.where("doc_id = component_id").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    rank_col = temp_column_name()
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy("text", to_json(struct("*")))
    )
    ranked = join_lookup(docs, tied_ids, join_keys, "left_semi").withColumn(
        rank_col, rank
    )
    return unique_docs.union(ranked.where(col(rank_col) == 1).drop(rank_col))


@contextmanager
def _open_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[_SimilarityJoin]:
    """Yield a similarity join, releasing its scratch tables and executor memory on exit."""
    spark = docs.sparkSession
    resources.set_default_arrow_batch_size(spark)
    with resources.short_lived_shuffles(spark), create_scratch_folder(
        spark, "jaccard"
    ) as scratch:
        yield _SimilarityJoin(docs, similarity, scratch)
    resources.release_executor_memory(spark)


@dataclass(frozen=True)
class _CountedTable:
    """A scratch table of ids and numeric columns, with its row count recorded at write time."""

    rows: DataFrame
    count: int


class _SimilarityJoin:
    """Intermediate tables of one similarity join. Edges (links) and candidates are pairs of ids `a` and `b`."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: OwnedFolder
    ):
        self._similarity = similarity
        self._scratch = scratch
        self._spark = docs.sparkSession
        texts = docs.select(
            col("doc_id").cast("long").alias("id"), or_empty("text").alias("text")
        )
        common_shingles = broadcast_per_worker(
            self._spark, pd.Index, self._common_shingles(texts)
        )
        sketch = map_texts(
            "text",
            lambda batch: shingles.sketch(batch, similarity, common_shingles()),
            shingles.SKETCH_SCHEMA,
        )
        sketches = texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
        self.sketches = materialize(sketches, "sketches", scratch)

        valid_sketches = self.sketches.where("id IS NOT NULL AND size > 0")
        canonical_ids = (
            valid_sketches.groupBy("digest")
            .agg(F.min("id").alias("b"), F.max("id").alias("last"))
            .where("b < last")
        )
        duplicates = self._keep(
            skew_join(valid_sketches, canonical_ids, "digest")
            .where("id > b")
            .select("id", "digest", "b")
        )
        self._copy_links = duplicates.rows.select(
            col("id").alias("a"), "b", lit(1.0).alias("jaccard")
        )
        sets = join_lookup(
            valid_sketches,
            duplicates.rows.drop("b"),
            _same_name_join_keys("id", "digest"),
            "left_anti",
            duplicates.count,
        )

        shared_prefixes = self._keep(_shared_prefixes(sets)).rows
        is_candidate = similarity.may_have_partner(col("count"), col("size"))
        candidate_ids = self._keep(
            shared_prefixes.groupBy("id", "size")
            .count()
            .where(is_candidate)
            .select("id")
        )
        # The first shingle shared by two similar sets is never in the extra margin at the end of a prefix.
        trimmed_prefixes = shared_prefixes.where(
            100 * col("rest") >= similarity.percent * col("size")
        )
        self._shared = join_lookup(
            trimmed_prefixes,
            candidate_ids.rows,
            _same_name_join_keys("id"),
            "left_semi",
            candidate_ids.count,
        )
        texts = join_lookup(
            texts,
            candidate_ids.rows,
            _same_name_join_keys("id"),
            "left_semi",
            candidate_ids.count,
        )
        signature = map_texts(
            "text",
            lambda batch: shingles.compute_signatures(batch, similarity.words),
            shingles.SIGNATURE_SCHEMA,
        )
        signatures = (
            texts.withColumn("signature", signature)
            .select("id", "text", "signature.*")
            .where("size > 0")
        )
        self._signed = materialize(signatures, "signed-texts", scratch)

    def all_links(self) -> DataFrame:
        members = self._tiles().withColumn("component", col("id"))
        counts = members.groupBy("tile").agg(
            F.count("*").alias("seekers"), F.count("*").alias("partners")
        )
        members = skew_join(members, counts.where("partners > 1"), "tile")
        both_sides = members.withColumn("seeking", explode(lit([True, False])))
        candidates = self._screen(both_sides).where("a > b").select("a", "b").distinct()
        return self._copy_links.unionByName(self._verify(self._keep(candidates)))

    def groups(self) -> DataFrame:
        """Return each linked `node` with the `root` of its connected component.

        Each set is first compared with the pivots (most representative sets) of its tiles, which connects most of each
        component. Then, in tiles that still span several components, every set outside the largest one probes all
        other components, verifying only its top candidates up to a quota. If any set reaches the quota, the remaining
        candidates are handled in another pass with a larger one.
        """
        tiles = self._tiles()
        quota = INITIAL_QUOTA.of(self._spark)
        roots = connected_components(
            self._copy_links.unionByName(
                self._verify(self._keep(self._with_pivots(tiles)))
            )
        )
        # Tiles that started with only two sets were already resolved by the pivot comparison.
        min_sets = 3
        while (
            unresolved := self._keep(
                self._mixed(_with_component(tiles, roots), min_sets)
            )
        ).count:
            probe_flags = when(
                col("component") == col("largest"), lit([False])
            ).otherwise(lit([True, False]))
            pairs = self._screen(
                unresolved.rows.withColumn("seeking", explode(probe_flags)), quota
            )
            rank = row_number().over(
                Window.partitionBy("a").orderBy(desc("bound"), "b")
            )
            candidates = (
                pairs.groupBy("a", "b")
                .agg(F.max("bound").alias("bound"))
                .withColumn("place", rank)
            )
            candidates = repartition_for_write(candidates.where(col("place") <= quota))
            metrics = struct(F.count("*"), F.max("place"))
            candidates, (count, max_rank) = materialize_with_metric(
                candidates, "candidates", metrics, self._scratch
            )
            if (
                count
                and (
                    edges := self._keep(self._verify(_CountedTable(candidates, count)))
                ).count
            ):
                roots = connected_components(edges.rows.select("a", "b").union(roots))
            if max_rank != quota:
                break
            tiles = unresolved.rows.select(tiles.columns)
            quota = quota * _QUOTA_GROWTH
            min_sets = 2
        return roots

    def _keep(self, df: DataFrame) -> _CountedTable:
        return _CountedTable(
            *materialize_with_metric(
                repartition_for_write(df), "ids", F.count("*"), self._scratch
            )
        )

    def _common_shingles(self, texts: DataFrame) -> np.ndarray:
        """Return shingles that recur in nearby rows, by ascending frequency. The selection affects only performance."""
        width = self._similarity.words

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sets = (
                chunk
                for batch in batches
                for chunk in shingles.shingle_sets(batch["text"], width)
            )
            return shingles.count_frequent_shingles(sets)

        frequencies = texts.select("text").mapInArrow(
            count_shingles, "shingle long, count long"
        )
        frequencies = self._keep(
            frequencies.groupBy("shingle").agg(F.sum("count").alias("count"))
        )
        limit = COMMON_SHINGLES.of(self._spark)
        top_shingles = (
            frequencies.rows
            if frequencies.count <= limit
            else keep_most_frequent(frequencies.rows, "count", limit)
        )
        hashes, counts = collect_columns(top_shingles)
        return hashes[np.lexsort((hashes, counts))]

    def _tiles(self) -> DataFrame:
        """Assign each set to two tiles per prefix shingle.

        Size bands are slightly wider than the maximum size ratio between similar sets.
        """
        band = floor(log("size") / math.log(101 / self._similarity.percent))
        tile = explode(array(xxhash64("shingle", band), xxhash64("shingle", band + 1)))
        return self._shared.select(tile.alias("tile"), "id", "size", "rest")

    def _with_pivots(self, tiles: DataFrame) -> DataFrame:
        """Pair each set with its tiles' pivots: the sets with the fewest shingles rarer than the tile's shingle."""
        pivot = F.min(struct(col("size") - col("rest"), "id", "size", "rest")).alias(
            "pivot"
        )
        pivots = (
            tiles.groupBy("tile")
            .agg(pivot, F.count("*").alias("members"))
            .where("members > 1")
        )
        is_candidate = self._similarity.is_reached(
            least("rest", "pivot.rest"), col("size"), col("pivot.size")
        )
        pairs = skew_join(tiles, pivots, "tile").where(
            is_candidate & (col("id") != col("pivot.id"))
        )
        return pairs.selectExpr("id AS a", "pivot.id AS b").distinct()

    def _mixed(self, members: DataFrame, min_sets: int) -> DataFrame:
        """Return the members of multi-component tiles that could still have a match within the tile."""
        component_stats = members.groupBy("tile", "component").agg(
            F.count("*").alias("count"), F.min("size").alias("least")
        )
        tile_stats = component_stats.groupBy("tile").agg(
            max_by("component", struct("count", "component")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("seekers"),
            F.sum("count").alias("partners"),
            F.min("least").alias("least"),
        )
        unresolved = skew_join(
            members, tile_stats.where(f"seekers > 0 AND partners >= {min_sets}"), "tile"
        )
        return unresolved.where(
            self._similarity.is_reached(col("rest"), col("size"), col("least"))
        ).drop("least")

    def _screen(self, members: DataFrame, quota: int | None = None) -> DataFrame:
        """Pair each probe (`seeking`) row with other members of its tile, keeping pairs that pass the bitmap filter.

        A tile's probe side (`seekers`) and build side (`partners`) are each hash-partitioned into blocks. A cell
        combines one block from each side.
        """
        similarity = self._similarity
        cell_rows = CELL_ROWS.of(self._spark)

        def assign_blocks(count_col: str, is_own_side: Column) -> Column:
            num_blocks = ceil(col(count_col) / cell_rows)
            own_block = array(pmod(xxhash64("id"), num_blocks))
            return explode(
                when(is_own_side, own_block).otherwise(sequence(lit(0), num_blocks - 1))
            )

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pairs
                for batch in batches
                for pairs in shingles.generate_candidate_pairs(
                    batch["rows"], similarity, quota
                )
            )

        cells = (
            skew_join(members, self._signed.drop("text"), ["id", "size"])
            .withColumn("seeker_block", assign_blocks("seekers", col("seeking")))
            .withColumn("partner_block", assign_blocks("partners", ~col("seeking")))
            .groupBy("tile", "seeker_block", "partner_block")
            .agg(
                collect_list(
                    struct("id", "component", "size", "rest", "seeking", "bitmap")
                ).alias("rows")
            )
        )
        return cells.select("rows").mapInArrow(
            generate_candidates, "a long, b long, bound double"
        )

    def _verify(self, candidates: _CountedTable) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their `jaccard` similarity."""
        similarity = self._similarity
        count = candidates.count

        @arrow_udf("long")
        def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            return shingles.count_shared_shingles(left, right, similarity)

        signatures = self._signed.select(
            "id", struct("text", "size", "bitmap").alias("set")
        )
        left_df = join_lookup(
            signatures,
            candidates.rows.selectExpr("a AS id", "b"),
            _same_name_join_keys("id"),
            "inner",
            count,
        )
        right_df = join_lookup(
            signatures,
            candidates.rows.selectExpr("b AS id"),
            _same_name_join_keys("id"),
            "left_semi",
            count,
        )
        # Join the potentially skewed side last, when row size reflects the cost of processing each row.
        pairs = skew_join(left_df, right_df.toDF("b", "other"), "b")
        return (
            pairs.withColumn(
                "shared", count_overlap.asNondeterministic()("set", "other")
            )
            .where(
                similarity.is_reached(col("shared"), col("set.size"), col("other.size"))
            )
            .selectExpr(
                "id AS a", "b", "shared / (set.size + other.size - shared) AS jaccard"
            )
        )


def _shared_prefixes(sets: DataFrame) -> DataFrame:
    """Return prefix shingles that may occur in another prefix, with `rest` as the suffix length from that shingle."""
    entries = sets.select(
        "id", "size", "n_rare", posexplode("prefix").alias("place", "shingle")
    )
    # Partitioning by rare shingles is safe from skew, since only common shingles are hot keys.
    frequency = F.count("*").over(Window.partitionBy("shingle"))
    rare = (
        entries.where("place < n_rare")
        .withColumn("holders", frequency)
        .where("holders > 1")
        .drop("holders")
    )
    shared = rare.unionByName(entries.where("place >= n_rare"))
    return shared.selectExpr("shingle", "id", "size", "size - place AS rest")


def _same_name_join_keys(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, roots, {"node": col("id")}, "left")
    return joined_df.withColumn("component", coalesce("root", "id")).drop("root")
