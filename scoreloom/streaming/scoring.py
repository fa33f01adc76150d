"""Streaming inference for prediction requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom import loans
from scoreloom.jobs.journal import StageJournal
from scoreloom.jobs.serve import (
    RESPONSE_SCHEMA,
    StoreReader,
    answer,
    predict_by_version,
    decode_requests,
)
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.registry import CHAMPION, ModelRegistry
from scoreloom.sources.appends import AppendOnlyTable
from scoreloom.sources.folders import Folder
from scoreloom.streaming.runner import StreamConfig, deduplicate_stream


def score_stream(
    requests: DataFrame,
    read_store: StoreReader,
    registry: ModelRegistry,
    responses: Folder,
    config: StreamConfig,
) -> StreamingQuery:
    """Score each request once with the champion loaded at startup. ``read_store`` is called for every batch."""
    version = registry.require(CHAMPION)
    model = registry.load(version)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        append_responses(
            answer(batch, read_store(batch), model, version), responses, batch_id
        )

    return _start_scoring_query(requests, score_batch, responses, config)


def serve_stream(
    requests: DataFrame,
    workspace: Workspace,
    responses: Folder,
    config: StreamConfig,
    mitigated: bool = False,
) -> StreamingQuery:
    """Score each request once with the model version that is deployed when its batch is processed.

    If ``mitigated``, decisions use the fairness rules saved by that version's audit.
    """
    load_model = lru_cache(maxsize=1)(workspace.registry.load)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        version = workspace.require_serving()
        rules = workspace.fairness_rules(version) if mitigated else None
        append_responses(
            answer(
                batch, workspace.store.read(batch), load_model(version), version, rules
            ),
            responses,
            batch_id,
        )

    return _start_scoring_query(requests, score_batch, responses, config)


def score_stream_with_swaps(
    requests: DataFrame,
    read_store: StoreReader,
    registry: ModelRegistry,
    responses: Folder,
    config: StreamConfig,
) -> StreamingQuery:
    """Score each request once with the champion as of its request time, following alias changes.

    The registry is reloaded for every batch, so promotions and rollbacks need no restart. The last alias change
    visible to each batch is journaled with the checkpoint, so a replayed batch ignores later changes.
    """
    alias_journal = StageJournal(config.checkpoint / "moves_seen")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        last_change_id = alias_journal.once(
            f"batch-{batch_id}", registry.last_change_id
        )
        versioned_requests = registry.with_alias_at(
            batch, "requested_at", last_change_id=last_change_id
        )
        scored = predict_by_version(
            versioned_requests, read_store(batch), registry, f"{CHAMPION}_version"
        )
        append_responses(scored, responses, batch_id)

    return _start_scoring_query(requests, score_batch, responses, config)


def append_responses(scored: DataFrame, responses: Folder, batch_id: int) -> None:
    """Append a batch to the response table idempotently. Responses written before an interruption are unchanged."""
    AppendOnlyTable(
        responses / f"batch_id={batch_id}", RESPONSE_SCHEMA, ["request_id"]
    ).add(scored)


def read_responses(responses: Folder) -> DataFrame:
    """Read all responses written so far."""
    return (
        AppendOnlyTable(responses, RESPONSE_SCHEMA, ["request_id"])
        .read()
        .select(*RESPONSE_SCHEMA.names)
    )


def _start_scoring_query(
    requests: DataFrame,
    score_batch: Callable[[DataFrame, int], None],
    responses: Folder,
    config: StreamConfig,
) -> StreamingQuery:
    config.claim(responses)
    decoded = decode_requests(requests).select(
        "request_id", "requested_at", loans.APPLICANT_ID_COL
    )
    return config.for_each_batch(deduplicate_stream(decoded, "request_id"), score_batch)
