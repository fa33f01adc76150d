"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints with a small Hamming distance."""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.components import connected_components
from scoreloom.llm.covering import find_near_duplicate_edges
from scoreloom.llm.groups import HotKeys, join_group_min, row_key
from scoreloom.llm.tasks import make_text_udf, sanitize_text
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

HASH_SEED = 42
TILE_ROWS = 2**22
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is 1 if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII letters are
    lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(text_bytes, shingle_words)
            for text_bytes in texts.cast(pa.binary()).to_pylist()
        ]

    return make_text_udf(compute_fingerprints, "long")(text)


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the id, ``fingerprint``, ``component_id`` (the group's minimum id), ``row_key``
    and ``is_first``, which marks the group's representative document. Fingerprints are deduplicated before the
    search, and texts are never shuffled.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows get identical results.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input produces empty output.
    """
    _validate_params(shingle_words, max_distance)
    return _group_fingerprints(
        _fingerprint_documents(docs, id_column, text_column, shingle_words),
        id_column,
        max_distance,
        tile_rows,
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, choosing the minimum id and preserving all columns."""
    _validate_params(shingle_words, max_distance)
    fingerprints = _fingerprint_documents(docs, id_column, text_column, shingle_words)
    representatives = _group_fingerprints(
        fingerprints, id_column, max_distance, tile_rows
    ).filter("is_first")
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("row_key"), F.struct("*").alias("row")
    )
    retained_docs = (
        HotKeys.of(fingerprints, "row_key")
        .thin(keyed_docs)
        .join(representatives, "row_key", "left_semi")
    )
    return retained_docs.dropDuplicates(["row_key"]).select("row.*")


def _validate_params(shingle_words: int, max_distance: int) -> None:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(sanitize_text(text_column), shingle_words)
    return materialize_to_scratch(
        docs.select(
            row_key(id_column, text_column).alias("row_key"),
            fingerprint.alias("fingerprint"),
        )
    )


def _group_fingerprints(
    fingerprints: DataFrame, id_column: str, max_distance: int, tile_rows: int
) -> DataFrame:
    edges = find_near_duplicate_edges(
        materialize_to_scratch(fingerprints.select("fingerprint").distinct()),
        max_distance,
        tile_rows,
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return join_group_min(
        materialize_to_scratch(with_roots), "root", F.col("row_key")
    ).select(
        F.col("row_key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("first")).alias("is_first"),
    )


def _compute_fingerprint(text_bytes: bytes, shingle_words: int) -> int:
    words = text_bytes.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_weights = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            batch
        )
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)
