"""Tests for per-site boilerplate line removal."""

from __future__ import annotations

import pytest

from tests.support import create_df, values
from tillsight.llm.boilerplate import (
    drop_and_count_boilerplate,
    drop_boilerplate,
    url_host,
)


def run_boilerplate_removal(session, pages, **thresholds):
    indexed_pages = [(n, *page) for n, page in enumerate(pages)]
    pages_df = create_df(session, "n int, source string, text string", indexed_pages)
    result = drop_and_count_boilerplate(pages_df.repartition(3), **thresholds)
    return values(result.orderBy("n").select("text", "n_lines", "n_dropped"))


def test_removes_only_lines_above_per_site_ratio(sharded):
    pages = [
        ("small", "menu\nbody 1"),
        ("small", "body 2\n menu\r\nmenu"),
        ("small", None),
    ]
    pages += [
        ("large", "menu\nbody 3"),
        ("large", "menu"),
        ("large", ""),
        ("large", "x\nx\nx"),
    ]
    assert run_boilerplate_removal(sharded, pages, max_ratio=0.5, min_pages=1) == [
        ("body 1", 2, 1),
        ("body 2", 3, 2),
        (None, 0, 0),
        ("menu\nbody 3", 2, 0),
        ("menu", 1, 0),
        ("", 1, 0),
        ("x\nx\nx", 3, 0),
    ]


def test_preserves_small_sites_and_blank_lines(spark):
    pages = [("tiny", "same")] * 2 + [(None, "same\n\n \nsame")] * 3
    assert (
        run_boilerplate_removal(spark, pages)
        == [("same", 1, 0)] * 2 + [("\n ", 4, 2)] * 3
    )


def test_removes_boilerplate_from_very_long_pages(spark):
    text = "\n".join(map(str, range(100_000)))
    pages = [("site", f"{text}\nown {n}") for n in range(3)]
    assert run_boilerplate_removal(spark, pages) == [
        (f"own {n}", 100_001, 100_000) for n in range(3)
    ]


def test_groups_pages_by_url_host(spark):
    # These URLs are synthetic.
    urls = [
        "https://A.example/1",
        "http://a.example:80/2?q",
        "https://b.example",
        "not a url",
    ]
    pages_df = create_df(
        spark, "url string, text string", [(url, "footer") for url in urls]
    )
    result = dict(values(drop_boilerplate(pages_df, url_host("url"), min_pages=2)))
    assert [result[url] for url in urls] == ["", "", "footer", "footer"]


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        run_boilerplate_removal(spark, [], max_ratio=0)
