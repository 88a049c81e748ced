"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import temp_column_name
from tillsight.operators.joins import lookup
from tillsight.storage import materialize

# Number of hash buckets for a site's boilerplate, so each line lookup scans only one bucket.
_NUM_BUCKETS = 256


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if absent. Typically used as the site key."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, so small sites keep their content. Lines
    are split on line feeds and compared by hash after trimming whitespace. Blank lines are kept,
    as are pages whose lines are all removed. Other columns are unchanged.

    Every row counts as a page, including duplicates and rows with null text, which stays null.
    Pages with a null host are treated as one site. A line exactly at `max_ratio` is kept. Long
    texts are not truncated, and empty input produces empty output.
    """
    content_col = temp_column_name(pages)
    df = _with_content_lines(pages, content_col, host, max_ratio, min_pages)
    return df.withColumn("text", F.array_join(content_col, "\n")).drop(content_col)


def drop_and_count_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Like `drop_boilerplate`, but add or replace `n_lines` (0 for null text) and `n_dropped`."""
    content_col = temp_column_name(pages)
    return (
        _with_content_lines(pages, content_col, host, max_ratio, min_pages)
        .withColumn("n_lines", F.zeroifnull(F.array_size(_split_lines())).cast("long"))
        .withColumn(
            "n_dropped", F.col("n_lines") - F.zeroifnull(F.array_size(content_col))
        )
        .withColumn("text", F.array_join(content_col, "\n"))
        .drop(content_col)
    )


def boilerplate_lines(
    pages: DataFrame, host: Column | str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each boilerplate line's `site` and `line` hashes, with `n_pages` and `site_pages`."""
    site = F.xxhash64(host).alias("site")
    non_blank_lines = F.array_remove(F.transform(_split_lines(), _trim_line), "")
    line_hashes = F.array_distinct(
        F.transform(non_blank_lines, lambda line: F.xxhash64(line))
    )
    repeated_lines = materialize(
        pages.select(site, F.explode(line_hashes).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    totals = materialize(pages.groupBy(site).agg(F.count("*").alias("site_pages")))
    return lookup(repeated_lines, totals, "site").filter(
        F.expr("n_pages / site_pages") > max_ratio
    )


def _with_content_lines(
    pages: DataFrame,
    output_col: str,
    host: Column | str,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """Add each page's non-boilerplate lines as the array column `output_col`.

    A site's boilerplate line count is bounded by its mean lines per page divided by `max_ratio`,
    regardless of page count. It can therefore be joined to the pages as one map per site, which
    avoids regrouping exploded lines into pages.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    by_site = materialize(
        boilerplate_lines(pages, host, max_ratio, min_pages)
        .groupBy("site", F.pmod("line", F.lit(_NUM_BUCKETS)).alias("bucket"))
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("site")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(bucket, lines))) AS boilerplate"
            )
        )
    )

    def is_content(line: Column) -> Column:
        line_hash = F.xxhash64(_trim_line(line))
        bucket = F.try_element_at("boilerplate", F.pmod(line_hash, F.lit(_NUM_BUCKETS)))
        return ~F.array_contains(bucket, line_hash).eqNullSafe(True)

    keyed_pages = pages.select(
        F.xxhash64(host).alias("site"), F.struct("*").alias("page")
    )
    content = F.filter(_split_lines("page.text"), is_content)
    return lookup(keyed_pages, by_site, "site", "left").select(
        "page.*", content.alias(output_col)
    )


def _split_lines(text_col: str = "text") -> Column:
    return F.split(text_col, "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))
