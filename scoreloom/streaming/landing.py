"""The file source for all streaming jobs: a Parquet landing table that receives new files."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoreloom.sources.folders import Folder

# Limits how much input is reprocessed after an interruption, regardless of backlog size.
MAX_BATCH_BYTES = 2**38


def read_landing_stream(
    table: Folder, schema: StructType, num_batches: int = 1
) -> DataFrame:
    """Stream a table's files in place, oldest first, regardless of file age and including partition columns.

    Each run ingests the files not yet recorded in its checkpoint. A micro-batch contains whole files totaling
    about ``1 / num_batches`` of the table's current size.
    """
    file_system, path = table.hadoop()
    batch_bytes = (
        math.ceil(file_system.getContentSummary(path).getLength() / num_batches)
        if num_batches > 1
        else 0
    )
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": min(batch_bytes or MAX_BATCH_BYTES, MAX_BATCH_BYTES),
    }
    # Spark's file source requires a directory or glob, so use an exact-match glob for a single-file table.
    source_path = (
        re.sub(r"[^/]+$", r"{\g<0>}", table.path)
        if file_system.isFile(path)
        else table.path
    )
    return (
        table.spark.readStream.schema(schema)
        .options(**options)
        .parquet(source_path)
        .select(*schema.names)
    )
