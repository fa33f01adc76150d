"""Binned distributions: histograms for reports and baseline quantile bins for streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.expressions import literal
from scoreloom.operators.cleaning import unpivot_finite_values
from scoreloom.operators.distances import union_baseline_and_current
from scoreloom.operators.ranking import Ranking
from scoreloom.operators.sizing import collect_at_most


def compute_shared_histograms(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute baseline and current counts and proportions over shared equal-width bins.

    The bins span each column's combined range, from ``lo`` to ``hi``. Empty bins are included.
    """
    values_df = unpivot_finite_values(
        union_baseline_and_current(baseline_df, current_df, columns), columns, ["_old"]
    ).withColumnRenamed("_old", "old")
    ranges = collect_at_most(
        values_df.groupBy("column_name").agg(F.min("value"), F.max("value")),
        len(columns),
        "columns",
    )
    value_range = _lookup_by_column_name(
        {name: [low, high] for name, low, high in ranges}
    )
    bounds = {"lo": value_range[0], "hi": value_range[1]}
    bin_no = F.expr(
        f"if(hi = lo, 0, least(floor((value - lo) / (hi - lo) * {n_bins}), {n_bins - 1}))"
    )

    def count_per_bin(condition: str) -> Column:
        return F.array(
            *(
                F.expr(f"sum(if({condition} AND bin_no = {i}, count, 0))")
                for i in range(n_bins)
            )
        )

    return (
        values_df.withColumns(bounds)
        .groupBy("column_name", "old", bin_no.alias("bin_no"))
        .count()
        .groupBy("column_name")
        .agg(
            count_per_bin("old").alias("b"),
            count_per_bin("NOT old").alias("c"),
            F.expr("sum(if(old, count, 0)) AS b_total"),
            F.expr("sum(if(old, 0, count)) AS c_total"),
        )
        .withColumns(bounds)
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin_no")
        .selectExpr(
            "column_name",
            "bin_no",
            "lo",
            "hi",
            "b[bin_no] AS n_baseline",
            "c[bin_no] AS n_current",
            "try_divide(b[bin_no], b_total) AS baseline_share",
            "try_divide(c[bin_no], c_total) AS current_share",
        )
    )


@dataclass(frozen=True)
class BaselineBins:
    """Quantile bin ``edges`` and per-bin proportions (``shares``) for each baseline column.

    A value's bin is the number of edges strictly below it. Because the bins are fixed, a streaming query only
    needs a few counts as state to evaluate a window.
    """

    n_bins: int
    edges: dict[str, list[float]]
    shares: dict[str, list[float]]

    @classmethod
    def fit(
        cls, baseline_df: DataFrame, columns: Sequence[str], n_bins: int = 10
    ) -> BaselineBins:
        """Compute bin edges at the exact ranks ``ceil(i * n / n_bins)``, omitting columns with no finite values."""
        values_df = unpivot_finite_values(baseline_df, columns)
        ranking = Ranking(values_df, "column_name", ["value"])
        ranks = {
            name: [-(-i * size // n_bins) for i in range(1, n_bins)]
            for name, size in ranking.sizes.items()
        }
        edges = {
            name: [row.value for row in edge_rows]
            for name, edge_rows in ranking.at(ranks).items()
        }
        histograms = collect_at_most(
            cls(n_bins, edges, {}).count(values_df, []), len(columns), "columns"
        )
        return cls(
            n_bins,
            edges,
            {
                name: [count / total for count in counts]
                for name, total, counts in histograms
            },
        )

    def count(self, values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute ``n_current`` and per-bin ``counts`` for each group and column.

        ``values_df`` is the output of ``unpivot_finite_values`` and may be a streaming DataFrame.
        """
        edges, value = F.col("edges"), F.col("value")
        bin_no = sum(
            ((edges[i] < value).cast("int") for i in range(self.n_bins - 1)), F.lit(0)
        )
        counts = [F.expr(f"count_if(bin_no = {i})") for i in range(self.n_bins)]
        return (
            values_df.withColumn("edges", _lookup_by_column_name(self.edges))
            .filter(edges.isNotNull())
            .withColumn("bin_no", bin_no)
            .groupBy(*group_cols, "column_name")
            .agg(F.count("*").alias("n_current"), F.array(*counts).alias("counts"))
        )

    def distance(self) -> Column:
        """Return the Jensen-Shannon distance (natural log) between a row's bin counts and the baseline."""

        def divergence(p: Column, count: Column) -> Column:
            q = count / F.col("n_current")
            return sum(
                F.when(share > 0, share * F.log(share * 2 / (p + q))).otherwise(0.0)
                for share in (p, q)
            )

        terms = F.zip_with(_lookup_by_column_name(self.shares), "counts", divergence)
        return F.sqrt(
            F.greatest(
                F.aggregate(terms, F.lit(0.0), lambda total, term: total + term),
                F.lit(0.0),
            )
            / 2
        )


def _lookup_by_column_name(values_by_column: dict[str, list[float]]) -> Column:
    return F.try_element_at(
        literal(values_by_column, "map<string, array<double>>"), F.col("column_name")
    )
