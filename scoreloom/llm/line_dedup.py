"""Remove duplicate runs of consecutive lines across a corpus using winnowing (Schleimer et al., 2003).

A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. For each line, take the shortest
qualifying window that starts there and select its minimum line hash as a fingerprint. Every qualifying run
contains a full window, so all its occurrences are guaranteed to select the same line.

Positions are joined on fingerprint, and matches are extended in both directions. All positions of a fingerprint
are extended together and stay grouped while their lines match, which avoids pairwise comparisons however often
a passage occurs. Extensions are capped at ``min_lines`` lines because overlapping extensions cover longer runs.

A shorter run is boilerplate if its document frequency is significantly higher than expected by chance. To detect
this, every short run is hashed and counted across the whole corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.expressions import bind
from scoreloom.llm.groups import HotKeys, join_group_min, row_key
from scoreloom.llm.tasks import make_text_udf, sanitize_text
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

# Per non-blank line: hash, preceding word count and line number. The latter two arrays end with their totals.
_LINE_INDEX_SCHEMA = "hashes array<long>, words_before array<int>, numbers array<int>, selected array<int>"

# Conservative estimate: assumes every word is about as frequent as the most common word in a language.
WORD_MATCH_PROBABILITY = 0.05
# Upper bound on the expected number of runs of each size that are flagged as boilerplate by chance.
FALSE_POSITIVE_BOUND = 0.01


def remove_repeated_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 3,
    min_words: int = 50,
    boilerplate: bool = False,
) -> DataFrame:
    """Remove previously seen runs of lines from each text and add their line numbers as ``removed_lines``.

    Occurrences are ordered by id (nulls last), then by position in the text. Lines are compared by a 64-bit hash of
    their words, ignoring spacing. Blank lines are not compared; they are kept or removed with the preceding line.

    With ``boilerplate``, runs below ``min_lines`` and ``min_words`` are also removed if they occur in more distinct
    texts than expected by chance. Two texts suffice for a long sentence, while a single word must be very common.

    All rows are retained, with empty text if every line is removed, and the first occurrence of each line is kept.
    Null and empty texts are unchanged. Rows with the same id and text are treated as one document and get the same
    result. Empty input returns an empty DataFrame.
    """
    line_indexes = _build_line_indexes(
        docs, id_column, text_column, min_lines, min_words
    )
    hot_keys = HotKeys.of(line_indexes, "row_key")
    runs = _find_duplicate_runs(
        hot_keys.thin(line_indexes), min_lines, min_words, boilerplate
    )
    line_numbers = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    )
    removals = materialize_to_scratch(
        runs.groupBy("row_key").agg(F.sort_array(line_numbers).alias("removed"))
    )

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    row = F.col("row")
    text = F.when(F.col("removed").isNull(), row[text_column]).otherwise(
        bind(F.split(row[text_column], "\n"), drop_removed_lines)
    )
    cleaned_row = row.withField(text_column, text).withField(
        "removed_lines", F.coalesce("removed", F.array())
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("row_key"), F.struct("*").alias("row")
    )
    return (
        hot_keys.left_join(keyed_docs, removals)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _build_line_indexes(
    docs: DataFrame, id_column: str, text_column: str, min_lines: int, min_words: int
) -> DataFrame:
    """Materialize each row's ``row_key`` and line index (see ``_LINE_INDEX_SCHEMA``)."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")

    def index_batch(texts: pa.Array) -> list[tuple]:
        return [
            _index_lines(utf8, min_lines, min_words)
            for utf8 in texts.cast(pa.binary()).to_pylist()
        ]

    line_index = make_text_udf(index_batch, _LINE_INDEX_SCHEMA)(
        sanitize_text(text_column)
    )
    keyed_indexes = docs.select(
        row_key(id_column, text_column).alias("row_key"), line_index.alias("outline")
    )
    return materialize_to_scratch(keyed_indexes.select("row_key", "outline.*"))


def _find_duplicate_runs(
    line_indexes: DataFrame, min_lines: int, min_words: int, boilerplate: bool
) -> DataFrame:
    """Return overlapping, zero-based spans (``row_key``, ``first_line``, ``last_line``) of all previously seen runs."""
    fingerprints = F.transform(
        "selected",
        lambda index: F.struct(index.alias("at"), F.col("hashes")[index].alias("hash")),
    )
    occurrences = line_indexes.select("row_key", F.inline(fingerprints))
    position = F.struct("row_key", "at")
    matches = join_group_min(occurrences, "hash", position, min_rows=2)
    with_seeds = line_indexes.join(
        matches.groupBy("row_key").agg(F.collect_set("at").alias("seeds")), "row_key"
    )

    extensions = F.flatten(
        F.transform("seeds", lambda seed: _extend_seed(seed, min_lines, min_words))
    )
    runs = with_seeds.select("row_key", F.inline(extensions))
    if boilerplate:
        runs = runs.union(
            _find_boilerplate(line_indexes, min_lines, min_words).select(*runs.columns)
        )
    duplicates = join_group_min(
        materialize_to_scratch(runs), "hash", position, min_rows=2
    ).filter(position > F.col("first"))
    return duplicates.select("row_key", "first_line", "last_line")


def _find_boilerplate(
    line_indexes: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return all occurrences of short runs that appear in more distinct texts than expected by chance."""
    runs = materialize_to_scratch(
        line_indexes.select(
            "row_key", F.inline(_enumerate_short_runs(min_lines, min_words))
        )
    )
    size_columns = ["n_lines", "n_words"]
    counts = materialize_to_scratch(
        runs.groupBy("hash", *size_columns).agg(
            F.count_distinct("row_key.digest").alias("n_texts")
        )
    )
    totals = counts.groupBy(*size_columns).agg(F.sum("n_texts").alias("n_runs"))
    repeated_runs = counts.filter("n_texts > 1").join(F.broadcast(totals), size_columns)
    significant_runs = repeated_runs.filter(
        _is_significant(F.col("n_texts"), F.col("n_words"), F.col("n_runs"))
    )
    return lookup_join(
        runs,
        materialize_to_scratch(significant_runs.select("hash", "n_texts")),
        ["hash"],
    ).filter("n_texts IS NOT NULL")


def _is_significant(n_texts: Column, n_words: Column, n_runs: Column) -> Column:
    """Use a Chernoff bound to check that no n-gram is likely to occur ``n_texts`` times in ``n_runs`` random runs."""
    log_possible_ngrams = n_words * -math.log(WORD_MATCH_PROBABILITY)
    log_expected = F.log(n_runs) - log_possible_ngrams
    chernoff_exponent = n_texts * (F.log(n_texts) - log_expected - 1) + F.exp(
        log_expected
    )
    return (F.log(n_texts) > log_expected) & (
        chernoff_exponent >= log_possible_ngrams - math.log(FALSE_POSITIVE_BOUND)
    )


def winnow(
    hashes: Sequence[int], words_before: Sequence[int], min_lines: int, min_words: int
) -> list[int]:
    """Return the distinct positions of each window's minimum hash, choosing the leftmost on ties."""
    selected = set()
    for start in range(len(hashes)):
        end = min(
            start + min_lines,
            bisect_left(words_before, words_before[start] + min_words),
        )
        if end <= len(hashes):
            selected.add(min(range(start, end), key=hashes.__getitem__))
    return sorted(selected)


def _index_lines(utf8: bytes, min_lines: int, min_words: int) -> tuple[list[int], ...]:
    lines = utf8.split(b"\n")
    hashes, words_before, line_numbers = [], [0], []
    for line_number, line in enumerate(lines):
        if words := line.split():
            hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63)
            words_before.append(words_before[-1] + len(words))
            line_numbers.append(line_number)
    return (
        hashes,
        words_before,
        [*line_numbers, len(lines)],
        winnow(hashes, words_before, min_lines, min_words),
    )


def _extend_seed(seed: Column, min_lines: int, min_words: int) -> Column:
    """Extend a seed line in both directions and return the qualifying runs of at most ``min_lines`` lines."""
    words_before = F.col("words_before")

    def build_run(start: Column, end: Column) -> Column:
        meets_threshold = (end - start >= min_lines) | (
            words_before[end] - words_before[start] >= min_words
        )
        return F.when(meets_threshold, _build_run_struct(start, end))

    def build_runs_from(start: Column) -> Column:
        ends = F.sequence(seed + 1, F.least(start + min_lines, F.size("hashes")))
        return F.transform(ends, lambda end: build_run(start, end))

    starts = F.sequence(F.greatest(seed - min_lines + 1, F.lit(0)), seed)
    return F.array_compact(F.flatten(F.transform(starts, build_runs_from)))


def _enumerate_short_runs(min_lines: int, min_words: int) -> Column:
    """Return every run below both size thresholds, with its ``n_lines`` and ``n_words``."""
    words_before = F.col("words_before")

    def build_run(start: Column, end: Column) -> Column:
        n_lines = end - start
        n_words = words_before[end] - words_before[start]
        run_struct = _build_run_struct(
            start, end, n_lines.alias("n_lines"), n_words.alias("n_words")
        )
        return F.when((n_lines < min_lines) & (n_words < min_words), run_struct)

    def build_runs_from(_: Column, start: Column) -> Column:
        ends = F.sequence(start + 1, F.least(start + min_lines, F.size("hashes")))
        return F.transform(ends, lambda end: build_run(start, end))

    return F.array_compact(F.flatten(F.transform("hashes", build_runs_from)))


def _build_run_struct(start: Column, end: Column, *extra_fields: Column) -> Column:
    line_numbers = F.col("numbers")
    return F.struct(
        F.xxhash64(F.slice("hashes", start + 1, end - start)).alias("hash"),
        start.alias("at"),
        line_numbers[start].alias("first_line"),
        (line_numbers[end] - 1).alias("last_line"),
        *extra_fields,
    )
