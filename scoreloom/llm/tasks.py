"""Helpers for running Python text processing in Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scoreloom.llm.arrays import chunk_by_size

CHUNK_BYTES = 2**21
MAX_CHUNK_ROWS = 2**14


def sanitize_text(column: str) -> Column:
    """Apply the text cleanup shared by all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``CHUNK_BYTES`` and at most ``MAX_CHUNK_ROWS`` rows."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + CHUNK_BYTES // MAX_CHUNK_ROWS, CHUNK_BYTES
    )


def make_text_udf(
    func: Callable[..., Any], return_type: str, stay_put: bool = False
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on each chunk to produce one value per text.

    ``stay_put`` marks the UDF as nondeterministic to prevent predicate pushdown, which would evaluate it twice.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in (texts, *other_columns)))
            for chunk in chunk_texts(texts)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return udf.asNondeterministic() if stay_put else udf


class CachedBroadcast:
    """A broadcast value of bounded size, deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Any:
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
