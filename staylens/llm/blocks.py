"""Documents in blocks of bounded size, and keys exchanged between blocks and buckets.

Operators that compare every document with the whole corpus send each block's distinct
keys to buckets by hash, settle each key there, and send the answers back to the blocks
that asked. A key goes once from each block, so no key can outgrow a task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import mix

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(``docs`` with a column ``block``, number of blocks). A document is never cut.

    Id and text choose the block, so different texts with one id, or with none, spread over
    all blocks; rows equal in both share one.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")), count


def bucket_codes(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key in the upper half, 32 bits that tell the bucket's keys apart in the lower.

    A few different keys of a bucket get one code, so a code only narrows a search down.
    """
    spread = mix(keys)
    return ((spread >> np.uint64(32)) * np.uint64(buckets) & np.uint64(0xFFFFFFFF00000000)) | (spread & np.uint64(0xFFFFFFFF))


def by_bucket(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(order that sorts ``codes`` by bucket, keeping their order inside; bounds of each bucket)."""
    bucket = codes >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))
