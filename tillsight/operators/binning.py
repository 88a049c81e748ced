"""Exact quantile binning, equal-width binning and adaptive selection between them.

Every method computes cut points in the column's own data type, and a value's bin is 1 plus the
number of cut points below it. A value on an edge therefore falls in the lower bin, and amounts are
never compared in floating point. Nulls get no bin and don't affect the edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tillsight.operators.joins import lookup, with_constants
from tillsight.operators.ordering import rows_at_positions
from tillsight.storage import materialize


def quantile_bins(df: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """Add `bin`, `lower_edge` and `upper_edge`. Duplicate edges produce empty bins.

    Edge k is the linear interpolation at position k * (n - 1) / bins of the n sorted values.
    """
    bin_spec = _compute_quantiles(df, [column], {}, (), bins).selectExpr(
        f"{column}.value AS _cuts",
        f"transform({column}, q -> double(q.edge) / {bins}) AS _edges",
    )
    return (
        with_constants(df, bin_spec)
        .selectExpr("*", f"1 + {_count_cuts_below_sql(column, '_cuts', bins)} AS bin")
        .selectExpr("*", "_edges[bin - 1] AS lower_edge", "_edges[bin] AS upper_edge")
        .drop(*bin_spec.columns)
    )


def equal_width_bins(df: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """Add an equal-width `bin`. A constant column is assigned to the middle bin."""
    low, high = f"min({column})", f"max({column})"
    bin_spec = df.selectExpr(
        f"{_equal_width_cuts_sql(low, high, df.schema[column].dataType, bins)} AS _cuts",
        f"{_lowest_bin_sql(low, high, bins)} AS _lowest",
    )
    return with_constants(df, bin_spec).selectExpr(
        *df.columns, f"_lowest + {_count_cuts_below_sql(column, '_cuts', bins)} AS bin"
    )


def with_adaptive_bins(
    df: DataFrame,
    columns: Sequence[str],
    tie_breakers: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
    bins: int = 5,
) -> DataFrame:
    """Add `<column>_bin` and `<column>_method` for each column, within each group of `by`.

    The method is 'quantile' if all edges are distinct, else 'equal_width'. A column with a
    tie-breaker (a unique integer column) is binned by rank instead of by value, so equal values may
    fall in different bins. Rows with a null in `by` get no bins.
    """
    tie_breakers = tie_breakers or {}
    spec_exprs, bin_exprs = [], []
    for column in columns:
        low = f"{column}[0].value"
        high = f"{column}[{bins}].value"
        spec_col = f"_{column}_scale"
        edges_distinct = f"size(array_distinct({column}.edge)) > {bins}"
        if column in tie_breakers:
            # Ranks are unique, so duplicate edges only occur when there is a single row.
            edges_distinct = f"{column}[0].tie != {column}[{bins}].tie"
        equal_width_cuts = _equal_width_cuts_sql(
            low, high, df.schema[column].dataType, bins
        )
        spec_exprs.append(f"""struct(
            if({edges_distinct}, 'quantile', 'equal_width') AS method,
            if({edges_distinct}, 1, {_lowest_bin_sql(low, high, bins)}) AS lowest,
            if({edges_distinct}, {column}.value, {equal_width_cuts}) AS cuts,
            {column}.tie AS ties) AS {spec_col}""")
        ties = (
            (tie_breakers[column], f"{spec_col}.ties")
            if column in tie_breakers
            else None
        )
        bin_exprs += [
            f"{spec_col}.lowest + {_count_cuts_below_sql(column, f'{spec_col}.cuts', bins, ties)} AS {column}_bin",
            f"{spec_col}.method AS {column}_method",
        ]
    bin_specs = _compute_quantiles(df, columns, tie_breakers, by, bins).selectExpr(
        *by, *spec_exprs
    )
    joined = (
        lookup(df, materialize(bin_specs), by, "left")
        if by
        else with_constants(df, bin_specs)
    )
    return joined.selectExpr(*df.columns, *bin_exprs)


def with_approximate_bins(
    df: DataFrame, columns: Sequence[str], bins: int = 5, rank_error: float = 0.001
) -> DataFrame:
    """Add `<column>_bin` using approximate quantiles computed in one pass, without sorting.

    Each cut point is within `rank_error` times the row count of its exact rank.
    """
    percentiles = ", ".join(f"{k / bins}D" for k in range(bins + 1))
    cut_exprs = [
        f"percentile_approx({column}, array({percentiles}), {int(1 / rank_error)}) AS _{column}_cuts"
        for column in columns
    ]
    bin_exprs = [
        f"1 + {_count_cuts_below_sql(name, f'_{name}_cuts', bins)} AS {name}_bin"
        for name in columns
    ]
    return with_constants(df, df.selectExpr(*cut_exprs)).selectExpr(
        *df.columns, *bin_exprs
    )


def _count_cuts_below_sql(
    column: str, cuts: str, bins: int, ties: tuple[str, str] | None = None
) -> str:
    """Build SQL counting interior cuts below a value. `ties` names a tie-breaker and its cuts."""
    indicators = []
    for k in range(1, bins):
        condition = f"{column} > {cuts}[{k}]"
        if ties:
            condition += f" OR {column} = {cuts}[{k}] AND {ties[0]} > {ties[1]}[{k}]"
        indicators.append(f"int({condition})")
    return " + ".join(indicators) or f"if({column} IS NULL, NULL, 0)"


def _equal_width_cuts_sql(low: str, high: str, data_type: DataType, bins: int) -> str:
    """Build SQL for evenly spaced cut points, rounded down to values `data_type` can represent."""
    cuts = [
        f"({bins - k}BD * {low} + {k}BD * {high}) / {bins}" for k in range(bins + 1)
    ]
    if not isinstance(data_type, (DoubleType, FloatType)):
        cuts = [f"floor({cut}, {getattr(data_type, 'scale', 0)})" for cut in cuts]
    clamped_cuts = ", ".join(f"greatest({cut}, {low})" for cut in cuts)
    return f"CAST(array({clamped_cuts}) AS ARRAY<{data_type.simpleString()}>)"


def _lowest_bin_sql(low: str, high: str, bins: int) -> str:
    return f"if({low} = {high}, {(bins + 1) // 2}, 1)"


def _compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    tie_breakers: Mapping[str, str],
    by: Sequence[str],
    bins: int,
) -> DataFrame:
    """Compute `bins + 1` quantiles per group and column with a single sort of the distinct values.

    Each quantile holds its `edge`, multiplied by `bins` to keep it exact, and the `value` and `tie`
    of the last row at or below it. No row lies between the two, so that row is the cut point.
    """
    histograms = [
        _build_histogram(df, column, tie_breakers.get(column), by).selectExpr(
            "*", f"{index} AS measure"
        )
        for index, column in enumerate(columns)
    ]
    histogram = reduce(DataFrame.union, histograms)

    # Edge k is interpolated at fraction `step / bins` between the rows in slots 2k and 2k + 1.
    positions = F.expr(f"""transform(
        sequence(0, {2 * bins + 1}),
        slot -> ((slot DIV 2) * (n - 1) + slot % 2 * {bins - 1}) DIV {bins})""")
    boundary_rows = rows_at_positions(
        histogram, ["value", "tie"], positions, [*by, "measure"]
    )
    agg_exprs, quantile_exprs = [], []
    for index, column in enumerate(columns):
        value = f"CAST(value AS {df.schema[column].dataType.simpleString()}) AS value"
        row = f"struct(slot, {value}, tie, (slot DIV 2) * (n - 1) % {bins} AS step)"
        agg_exprs.append(
            f"sort_array(collect_list({row}) FILTER (WHERE measure = {index})) AS {column}"
        )
        quantile_exprs.append(f"""if(size({column}) = 0, NULL, transform(
            filter({column}, row -> row.slot % 2 = 0),
            row -> struct(
                row.value AS value,
                row.tie AS tie,
                row.value * ({bins} - row.step) + {column}[row.slot + 1].value * row.step AS edge)
        )) AS {column}""")
    return (
        boundary_rows.groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(*by, *quantile_exprs)
    )


def _build_histogram(
    df: DataFrame, column: str, tie_breaker: str | None, by: Sequence[str]
) -> DataFrame:
    """Return the row `count` per group, `value` and `tie`."""
    non_null = df.filter(f"{column} IS NOT NULL")
    if tie_breaker:
        return non_null.selectExpr(
            *by, f"{column} AS value", "1L AS count", f"{tie_breaker} AS tie"
        )
    return (
        non_null.groupBy(*by, F.col(column).alias("value"))
        .count()
        .selectExpr("*", "0L AS tie")
    )
