"""Main text extraction from web pages using per-host voting on container paths.

Pages on the same host share a few templates. Each page scores its containers and votes for the top-scoring path.
A second pass extracts text at the host's winning paths, which corrects pages where a long sidebar or comment
thread outscores a short article.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.page_outline import PageOutline
from scoreloom.llm.tasks import make_text_udf, sanitize_text
from scoreloom.llm.urls import extract_host
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

MAX_CANDIDATE_PATHS = 8


@dataclass(frozen=True)
class VoteThreshold:
    """The minimum vote count (``min_votes``) and fraction of its host's votes (``min_share``) a path needs to win."""

    min_votes: int = 2
    min_share: float = 0.01

    def __post_init__(self) -> None:
        if not 0 < self.min_share <= 1:
            raise ValueError("min_share must be above 0 and at most 1")


def vote_on_paths(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    quorum: VoteThreshold = VoteThreshold(),
) -> DataFrame:
    """Return the winning ``paths`` for each ``host``, most reliable first.

    Each page lists its top containers as candidates and votes for the first. A path wins if it meets ``quorum`` and
    ranks first on at least half of the pages that list it, so each of a host's templates can have its own winner.

    At most ``1 / min_share`` paths per host can meet the quorum. Each task emits only that many top paths per host,
    which keeps every winner and prevents a very large host from becoming a hot key.
    """
    candidate_paths = make_text_udf(_get_candidate_paths, "array<string>")(
        sanitize_text(html_column)
    )
    candidates_df = pages.select(
        extract_host(url_column).alias("host"),
        F.posexplode(candidate_paths).alias("place", "path"),
    )
    counts_df = candidates_df.groupBy("host", "path").agg(
        F.count_if(F.col("place") == 0).alias("votes"), F.count("*").alias("n")
    )
    votes, n_listed = F.col("votes"), F.col("n")
    rank = F.row_number().over(Window.partitionBy("host").orderBy(votes.desc(), "path"))
    votes_df = materialize_to_scratch(
        counts_df.filter((F.col("host") != "") & (votes > 0))
    )
    top_paths_df = votes_df.filter(
        (votes >= quorum.min_votes) & (2 * votes >= n_listed)
    )
    top_paths_df = top_paths_df.withColumn("rank", rank).filter(
        F.col("rank") <= math.ceil(1 / quorum.min_share)
    )
    host_totals_df = votes_df.groupBy("host").agg(F.sum(votes).alias("turnout"))
    winners_df = top_paths_df.join(host_totals_df, "host").filter(
        votes / F.col("turnout") >= quorum.min_share
    )
    by_reliability = F.sort_array(
        F.collect_list(F.struct(-votes / (n_listed + 2), "path"))
    )
    return winners_df.groupBy("host").agg(by_reliability["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    quorum: VoteThreshold = VoteThreshold(),
) -> DataFrame:
    """Add the article ``text``, its ``container_path``, and a ``by_consensus`` flag for paths chosen by host vote.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. HTML
    entities are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    A page with no host, or no text at a winning path, falls back to its own top-scoring container (the first on a
    tie). Null HTML, or HTML with no article, yields empty text and a null path. Text is never truncated.
    Duplicate rows each cast a vote and get identical results. Empty input produces no rows.
    """
    winners_df = materialize_to_scratch(
        vote_on_paths(pages, url_column, html_column, quorum)
    )
    keyed_df = pages.select(
        extract_host(url_column), sanitize_text(html_column), F.struct("*")
    ).toDF("host", "html", "row")
    extract_udf = make_text_udf(
        _extract_articles, "text string, container_path string, by_consensus boolean"
    )
    article = extract_udf("html", "paths")
    row = F.col("row")
    for name in ("text", "container_path", "by_consensus"):
        row = row.withField(name, article[name])
    return (
        lookup_join(keyed_df, winners_df, ["host"])
        .select(row.alias("row"))
        .select("row.*")
    )


def _get_candidate_paths(pages: pa.Array) -> list[list[str]]:
    top_containers = (
        PageOutline(markup).containers[:MAX_CANDIDATE_PATHS]
        for markup in pages.to_pylist()
    )
    return [
        list(dict.fromkeys(container.path() for container in containers))
        for containers in top_containers
    ]


def _extract_articles(
    pages: pa.Array, winners: pa.Array
) -> list[tuple[str, str | None, bool]]:
    return [
        _extract_article(PageOutline(markup), paths or [])
        for markup, paths in zip(pages.to_pylist(), winners.to_pylist())
    ]


def _extract_article(
    page: PageOutline, paths: list[str]
) -> tuple[str, str | None, bool]:
    for path in paths:
        if containers := page.at(path):
            return page.text_of(containers), path, True
    if not page.containers:
        return "", None, False
    path = page.containers[0].path()
    return page.text_of(page.at(path)), path, False
