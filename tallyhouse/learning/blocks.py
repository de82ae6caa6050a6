"""Aggregate vectors from products to their buyers and back, without materializing a vector per purchase.

Purchases are hash-partitioned by customer into blocks. A product's vector is sent once to each block containing its
buyers, and each block returns one partial sum per product. Both are shuffled as compressed pages. Blocks are few and
bounded in size, so shuffle volume is independent of the shuffle partition count and popular products cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    pmod,
    xxhash64,
)

from tallyhouse.settings import BLOCK_PURCHASES
from tallyhouse.sources.scratch import materialize

_MIN_BLOCKS, _MIN_SHARDS = 4, 32
_PURCHASES_PER_PAGE = 1 << 20
# Approximate task memory used by one customer vector, as an equivalent number of purchases.
_CUSTOMER_WEIGHT = 12
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Keep about twelve decimal places. Further digits are far below a saved score's precision and do not compress.
_FRACTION_BITS = 40

_PAGE_SCHEMA = "key int, ids binary, numbers binary"


@dataclass(frozen=True)
class PurchaseBlocks:
    """Customer-product pairs, partitioned into blocks by customer. Create with `build_purchase_blocks`.

    `vectors_df` arguments have a `product_id`, its `blocks`, and a `vector` of length `dim`. Missing products
    contribute zero. Callbacks receive a matrix of sums with one column per customer in the block.
    """

    _parts: DataFrame
    _shards: int

    def products(self) -> DataFrame:
        """Return each `product_id` with its number of `buyers` and the `blocks` that contain them."""

        def decode_buyer_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in batch.to_pylist()):
                ids = _decompress_array(part["product_ids"])
                buyer_counts = _decompress_array(part["buyers"])
                yield pa.record_batch(
                    {
                        "product_id": ids,
                        "buyers": buyer_counts,
                        "block": np.full(len(ids), part["key"]),
                    }
                )

        parts_df = self._parts.select("key", "product_ids", "buyers")
        return (
            parts_df.mapInArrow(
                decode_buyer_counts, "product_id long, buyers long, block long"
            )
            .groupBy("product_id")
            .agg(F.sum("buyers").alias("buyers"), collect_list("block").alias("blocks"))
        )

    def largest_sums(self, vectors_df: DataFrame, dim: int) -> DataFrame:
        """Return each `customer_id`, its product count (`owns`) and the first argmax of its vector sum (`largest`)."""

        def compute_argmax(parts: pa.Table, pages: pa.Table) -> pa.Table:
            block = _Block(parts)
            max_indices = (
                block.sums_by_customer(pages, dim).argmax(axis=0).astype(np.int32)
            )
            return pa.table(
                {
                    "customer_id": _concat_parts(parts, "customer_ids"),
                    "owns": block.owns,
                    "largest": max_indices,
                }
            )

        return _cogroup_blocks(
            self._parts,
            vectors_df,
            dim,
            compute_argmax,
            "customer_id long, owns long, largest int",
        )

    def round_trip(
        self, vectors_df: DataFrame, dim: int, weight_fn: Callable[[np.ndarray], float]
    ) -> DataFrame:
        """Return the `products`, each with the sum of its buyers' `weights`.

        `weight_fn` converts the per-customer sums to weights in place and returns a scalar metric. Summing the
        `figure` column gives the total of that metric across all blocks.
        """
        num_shards = self._shards

        def compute_partial_sums(parts: pa.Table, pages: pa.Table) -> pa.Table:
            block = _Block(parts)
            sums = block.sums_by_customer(pages, dim)
            metric = weight_fn(sums)
            pages = list(block.sums_by_product(sums, num_shards))
            block_fields = {
                "block": parts["key"][0].as_py(),
                "figure": metric / len(pages),
            }
            return _table(page | block_fields for page in pages)

        def merge_partial_sums(pages: pa.Table) -> pa.Table:
            ids, numbers = zip(*_decode_pages(pages, dim + 1))
            block_ids = pages["block"].to_numpy().repeat(list(map(len, ids)))
            product_ids, order, offsets = _sort_and_group(np.concatenate(ids))
            sums = np.add.reduceat(
                np.hstack(numbers).take(order, axis=1), offsets[:-1], axis=1
            )
            columns = {
                "product_id": product_ids,
                "buyers": sums[0].astype(np.int64),
                "blocks": pa.ListArray.from_arrays(offsets, block_ids[order]),
                "weights": pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * dim, sums[1:].T.ravel()
                ),
                "figure": np.full(
                    len(product_ids),
                    pages["figure"].to_numpy().sum() / len(product_ids),
                ),
            }
            return pa.table(columns)

        parts_df = self._parts.drop("customer_ids")
        partial_sums_df = _cogroup_blocks(
            parts_df,
            vectors_df,
            dim,
            compute_partial_sums,
            f"{_PAGE_SCHEMA}, block long, figure double",
        )
        schema = "product_id long, buyers long, blocks array<long>, weights array<double>, figure double"
        return partial_sums_df.groupBy("key").applyInArrow(merge_partial_sums, schema)


def build_purchase_blocks(purchases_df: DataFrame) -> PurchaseBlocks:
    """Materialize (`customer_id`, `product_id`) pairs as blocks in a scratch table, dropping pairs with a null id."""
    pairs_df = purchases_df.select(
        col("customer_id").cast("long"), col("product_id").cast("long")
    ).dropna()
    num_purchases, num_customers = pairs_df.agg(
        count("*"), approx_count_distinct("customer_id")
    ).first()
    estimated_size = max(num_purchases, num_customers * _CUSTOMER_WEIGHT)
    num_blocks = max(
        estimated_size // BLOCK_PURCHASES.of(purchases_df.sparkSession) + 1, _MIN_BLOCKS
    )

    def encode_purchase_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for customer_ids, product_ids, block_ids in (
            map(np.asarray, batch.columns) for batch in batches
        ):
            yield from _table(
                _encode_page(key, product_ids[idx], customer_ids[idx])
                for key, idx in _iter_group_indices(block_ids)
            ).to_batches()

    def build_block_index(pages: pa.Table) -> pa.Table:
        product_ids, customer_ids = map(
            np.hstack, zip(*_decode_pages(pages, 1, np.int64))
        )
        encoded_customers = pa.array(customer_ids[0]).dictionary_encode()
        unique_product_ids, order, offsets = _sort_and_group(product_ids)
        columns = {
            "customer_ids": encoded_customers.dictionary.to_numpy(),
            "product_ids": unique_product_ids,
            "buyers": np.diff(offsets),
            "members": encoded_customers.indices.to_numpy()[order].astype(np.int64),
        }
        num_parts = len(product_ids) // _PURCHASES_PER_PAGE + 1
        compressed = {
            name: list(map(_compress_array, np.array_split(values, num_parts)))
            for name, values in columns.items()
        }
        return pa.table(
            {
                "key": pa.repeat(pages["key"][0], num_parts),
                "part": np.arange(num_parts),
                **compressed,
            }
        )

    pages_df = pairs_df.withColumn(
        "block", pmod(xxhash64("customer_id"), num_blocks)
    ).mapInArrow(encode_purchase_pages, _PAGE_SCHEMA)
    schema = "key int, part long, customer_ids binary, product_ids binary, buyers binary, members binary"
    parts_df = materialize(
        pages_df.groupBy("key").applyInArrow(build_block_index, schema),
        "purchase-blocks",
    )
    return PurchaseBlocks(
        parts_df, max(num_purchases // _PURCHASES_PER_PAGE, _MIN_SHARDS)
    )


class _Block:
    """One block's purchases in a CSR-like layout: product ids in ascending order, each with its buyers' indices."""

    def __init__(self, parts: pa.Table):
        self._product_ids = _concat_parts(parts, "product_ids")
        self._buyers = _concat_parts(parts, "buyers")
        self._members, self._ends = (
            _concat_parts(parts, "members"),
            self._buyers.cumsum(),
        )
        self.owns = np.bincount(self._members)

    def sums_by_customer(self, pages: pa.Table, dim: int) -> np.ndarray:
        sums = np.zeros((dim, len(self.owns)))
        for ids, vectors in _decode_pages(pages, dim):
            buyer_indices, buyer_counts = self._buyers_of(
                np.searchsorted(self._product_ids, ids)
            )
            for component_sums, component_values in zip(sums, vectors):
                np.add.at(
                    component_sums, buyer_indices, component_values.repeat(buyer_counts)
                )
        return sums

    def sums_by_product(self, weights: np.ndarray, num_shards: int) -> Iterator[dict]:
        """Yield one page per product shard, holding the buyer counts followed by the summed weights."""
        # Quantize relative to each row's mean, so that rows of very small weights keep their relative precision.
        _, exponents = np.frexp((weights @ self.owns)[:, None] / len(self._members))
        for shard, product_indices in _iter_group_indices(
            (self._product_ids.view(np.uint64) * _HASH_FACTOR >> 32) % num_shards
        ):
            buyer_indices, buyer_counts = self._buyers_of(product_indices)
            starts = buyer_counts.cumsum() - buyer_counts
            sums = np.array(
                [np.add.reduceat(row[buyer_indices], starts) for row in weights]
            )
            yield _encode_page(
                shard,
                self._product_ids[product_indices],
                np.vstack([buyer_counts, _quantize(sums, exponents)]),
            )

    def _buyers_of(self, product_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated buyer indices of the given products, and the buyer count of each."""
        counts = self._buyers[product_indices]
        return (
            self._members[
                (self._ends[product_indices] - counts.cumsum()).repeat(counts)
                + np.arange(counts.sum())
            ],
            counts,
        )


def _cogroup_blocks(
    parts_df: DataFrame,
    vectors_df: DataFrame,
    dim: int,
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block's parts with its product vector pages and apply `block_fn`, whose output matches `schema`."""

    def encode_vector_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, blocks, vectors in (batch.columns for batch in batches):
            quantized = _quantize(vectors.flatten().to_numpy().reshape(-1, dim))
            product_indices = np.arange(len(ids)).repeat(
                blocks.value_lengths().to_numpy()
            )
            indices_by_block = (
                (key, product_indices[idx])
                for key, idx in _iter_group_indices(blocks.flatten().to_numpy())
            )
            yield from _table(
                _encode_page(key, ids.to_numpy()[idx], quantized[idx].T)
                for key, idx in indices_by_block
            ).to_batches()

    pages_df = vectors_df.select("product_id", "blocks", "vector").mapInArrow(
        encode_vector_pages, _PAGE_SCHEMA
    )
    return (
        parts_df.groupBy("key")
        .cogroup(pages_df.groupBy("key"))
        .applyInArrow(block_fn, schema)
    )


def _quantize(numbers: np.ndarray, exponents: np.ndarray | int = 0) -> np.ndarray:
    return np.ldexp(
        np.rint(np.ldexp(numbers, _FRACTION_BITS - exponents)),
        exponents - _FRACTION_BITS,
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the indices that sort `keys`, and the group offsets in that sorted order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return keys[starts], order, np.append(starts, len(keys))


def _iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    unique_keys, order, offsets = _sort_and_group(keys)
    return zip(unique_keys.tolist(), np.split(order, offsets[1:-1]))


def _encode_page(key: int, ids: np.ndarray, numbers: np.ndarray) -> dict:
    return {
        "key": np.int32(key),
        "ids": _compress_array(np.diff(ids, prepend=0)),
        "numbers": _compress_array(numbers),
    }


def _table(pages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(pages))


def _decode_pages(
    pages: pa.Table, dim: int, dtype: type = np.float64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each page's ids and a matrix with `dim` rows and one column per id."""
    for ids, numbers in zip(pages["ids"], pages["numbers"]):
        yield _decompress_array(ids.as_py()).cumsum(), _decompress_array(
            numbers.as_py()
        ).view(dtype).reshape(dim, -1)


def _concat_parts(parts: pa.Table, column: str) -> np.ndarray:
    return np.concatenate(
        [
            _decompress_array(parts[column][row].as_py())
            for row in np.argsort(parts["part"].to_numpy())
        ]
    )


def _compress_array(numbers: np.ndarray) -> bytes:
    """Split 64-bit values into byte planes, compress each with zstd, and prepend the uncompressed size."""
    planes = numbers.ravel().view(np.uint8).reshape(-1, 8).T.copy()
    return b"".join(
        [
            numbers.nbytes.to_bytes(8),
            *(pa.compress(plane.tobytes(), "zstd", True) for plane in planes),
        ]
    )


def _decompress_array(data: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return planes.reshape(8, -1).T.ravel().view(np.int64)
