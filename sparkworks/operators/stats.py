"""Column statistics computed in one distributed pass: null profiles, medians
and Pearson correlation matrices.

Each statistic is an aggregate whose per-task partial state is small (a count,
a sketch or a handful of moments), so Spark combines inside each task before
the shuffle and the result is one row however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ordering import running_sum_within_key


def _long(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """A one-row DataFrame of columns ``names`` as one row per name."""
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).alias(value_col)) for n in names])
    return one_row.select(F.inline(pairs))


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column_name, n_null, n_rows)``: nulls per column and the row count, in one pass.
    NaN is a value, not a null."""
    cols = cols or df.columns
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
                 F.count(F.lit(1)).alias("_n_rows"))
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null"), F.col("_n_rows").alias("n_rows"))
        for c in cols])))


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """``(column_name, median)``: approximate medians of all ``cols`` in one pass.

    ``percentile_approx`` keeps a bounded quantile sketch per task; with
    ``accuracy`` a the rank error is at most 1/a of the non-null count. The
    median is a value that occurs in the column; an all-null column gives null.
    """
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols])
    return _long(one, cols, "column_name", "median")


def lower_medians(df: DataFrame, cols: list[str], value_type: str = "int") -> DataFrame:
    """``(column_name, fill_value)``: the exact lower median of each column, the
    smallest value v with at least half of the non-null values <= v; null for an
    all-null column.

    Values are counted per (column, value) with a partial aggregate, so the
    shuffle carries one row per distinct value per task. The running count over
    each column's distinct values is range-partitioned, so a column with very
    many distinct values is spread over tasks too.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("v")) for c in cols])))
    counts = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("k"))
    totals = counts.groupBy("column_name").agg(F.sum("k").alias("total"))
    running = running_sum_within_key(counts, "column_name", ["v"], "k")
    found = (running.join(totals, "column_name").where(F.col("_cum") * 2 >= F.col("total"))
             .groupBy("column_name").agg(F.min("v").alias("fill_value")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left")


def pearson_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(col_a, col_b, corr)``: sample Pearson correlation of each pair, all in
    one aggregate; null when either column is constant or has fewer than two
    rows. A column paired with itself gives exactly 1 when it is not constant."""
    cols = sorted({c for p in pairs for c in p})
    dbl = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.stddev_samp(dbl[c]).alias(f"sd__{c}") for c in cols]
    seen = set()
    for a, b in pairs:
        key = tuple(sorted((a, b)))
        if a != b and key not in seen:
            seen.add(key)
            aggs.append(F.covar_samp(dbl[key[0]], dbl[key[1]]).alias(f"cov__{key[0]}__{key[1]}"))
    one = df.agg(*aggs)

    def corr(a: str, b: str):
        sd_a, sd_b = F.col(f"sd__{a}"), F.col(f"sd__{b}")
        if a == b:
            return F.when(sd_a > 0, F.lit(1.0))
        x, y = sorted((a, b))
        r = F.when((sd_a > 0) & (sd_b > 0), F.try_divide(F.col(f"cov__{x}__{y}"), sd_a * sd_b))
        # Rounding can carry the quotient of nearly proportional columns past 1.
        return F.when(~F.isnan(r) & (F.abs(r) > 1), F.signum(r)).otherwise(r)

    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr(a, b).alias("corr"))
            for a, b in pairs]
    return one.select(F.inline(F.array(*rows)))


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every ordered pair of ``cols``, the diagonal included."""
    return pearson_pairs(df, [(a, b) for a in cols for b in cols])


def pearson_sql(pairs: list[tuple[str, str]], source: str) -> str:
    """DuckDB text of ``pearson_pairs`` over the relation ``source``: a CTE
    named ``m`` (to follow a WITH list) and the pair rows."""
    cols = sorted({c for p in pairs for c in p})
    aggs = [f"stddev_samp(CAST({c} AS DOUBLE)) AS sd_{c}" for c in cols]
    aggs += [f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS cov_{a}_{b}"
             for a in cols for b in cols if a < b]
    rows = []
    for a, b in pairs:
        if a == b:
            expr = f"CASE WHEN sd_{a} > 0 THEN 1.0 END"
        else:
            x, y = sorted((a, b))
            expr = f"CASE WHEN sd_{a} > 0 AND sd_{b} > 0 THEN cov_{x}_{y} / (sd_{a} * sd_{b}) END"
        rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr FROM m")
    return f", m AS (SELECT {', '.join(aggs)} FROM {source})\n" + "\nUNION ALL\n".join(rows)
