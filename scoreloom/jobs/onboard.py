"""Load a CSV export with an unknown schema into the feature store as a typed table, feature view and snapshot."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from scoreloom.features.store import OnlineStore
from scoreloom.features.view import FeatureView
from scoreloom.sources.csv_files import infer_schema, read_csv
from scoreloom.sources.folders import Folder, CommitLog
from scoreloom.sources.schemas import (
    BIGINT,
    TIMESTAMP,
    ZONED_TIMESTAMP,
    SchemaMismatch,
    record,
)

# Column names used internally by the typed table and the store.
_RESERVED_COLUMNS = ("malformed", "action", "event_date", "key_bucket")


def onboard(
    source: Folder,
    target: Folder,
    key: str,
    time_field: str,
    row_id: str,
    as_of: datetime,
    lifetime: timedelta = timedelta(days=365),
    multiline: bool = True,
) -> OnlineStore:
    """Infer the source schema, write all records to ``target/records``, and load ``target/online_features``.

    ``key``, ``time_field`` and ``row_id`` are original header names; the highest ``row_id`` breaks timestamp ties.
    Columns are renamed by ``normalize_column_names``, and the table's ``_source`` log records the header and view.
    The table keeps timezone-aware timestamps; the snapshot converts them to UTC.
    """
    fallback_types = {key: BIGINT, row_id: BIGINT, time_field: ZONED_TIMESTAMP}
    schema = infer_schema(source, multiline=multiline, if_empty=fallback_types)
    if missing_cols := [name for name in fallback_types if name not in schema.names]:
        raise SchemaMismatch(f"the header lacks {', '.join(missing_cols)}")
    name_map = dict(zip(schema.names, normalize_column_names(schema.names)))
    feature_types = {
        name_map[field.name]: (
            TIMESTAMP if field.dataType == ZONED_TIMESTAMP else field.dataType
        )
        for field in schema
        if field.name not in (key, time_field)
    }
    view_name = target.path.rstrip("/").rpartition("/")[2]
    view = FeatureView(
        view_name,
        name_map[key],
        name_map[time_field],
        record(**feature_types),
        lifetime,
        {},
        schema[key].dataType,
    )

    records_df = read_csv(source, schema, multiline=multiline).toDF(
        "malformed", *name_map.values()
    )
    # Fail before writing anything if the time field is not a timestamp column.
    view.project(records_df)
    stored_df = (target / "records").write(records_df)
    CommitLog(target / "records" / "_source").append(
        {"header": name_map, "view": view.describe()}
    )
    store = OnlineStore.at(view, target / "online_features")
    store.load(stored_df, name_map[row_id], end=as_of, afresh=True)
    return store


def normalize_column_names(header: Sequence[str]) -> list[str]:
    """Lowercase header names and join words with underscores. Duplicate or reserved names get a position suffix."""
    names = list(_RESERVED_COLUMNS)
    for position, raw_name in enumerate(header, start=1):
        name = "_".join(re.findall(r"[^\W_]+", raw_name.lower())) or "column"
        while name in names:
            name = f"{name}_{position}"
        names.append(name)
    return names[len(_RESERVED_COLUMNS) :]
