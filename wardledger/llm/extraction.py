"""Main-text extraction from web pages using per-site wrapper induction.

A wrapper needs only a few dozen pages, but a host may have billions. Each host's pages are therefore
hash-partitioned into cohorts of bounded size. Each cohort induces a wrapper from all its pages and applies
it in the same task, so every page is shuffled once and the wrappers never need to be joined back.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from wardledger.llm.arrays import iter_groups, text_slices
from wardledger.llm.frames import shuffle_partitions, stored
from wardledger.llm.wrappers import extract_articles
from wardledger.operators.skew import lookup_join
from wardledger.shipping import ship_package

# Parsed trees are memory-intensive, so a cohort caches them for this much HTML and re-parses the rest.
COHORT_BYTES = 8 << 20


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    host = regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit(""))


def extract_main_text(pages: DataFrame, cohort_size: int = 48) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed. Text
    blocks are trimmed and joined with single spaces; null HTML yields an empty string. A host's only page
    is extracted from its own markup alone, and pages without a host are treated as one site. Null and
    duplicate ids pass through. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    ship_package(pages.sparkSession)
    with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        "html",
        extract_host(col("url")).alias("host"),
    )
    cohort_counts = with_host.groupBy("host").agg(
        ceil(count("*") / cohort_size).alias("cohorts")
    )
    with_host = lookup_join(
        with_host, stored(cohort_counts.filter("cohorts > 1"), "large-hosts"), ["host"]
    )
    page_hash = xxhash64("page_id", "url", "html")
    cohort_key = xxhash64("host", pmod(page_hash, coalesce("cohorts", lit(1))))
    return (
        with_host.select(
            "page_id",
            "url",
            "html",
            cohort_key.alias("cohort"),
            page_hash.alias("ticket"),
        )
        .repartition(shuffle_partitions(pages), "cohort")
        .sortWithinPartitions("cohort", "ticket")
        .mapInArrow(_extract, "page_id long, url string, text string")
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cohort in iter_groups(batches, "cohort"):
        texts = extract_articles(
            (page if page.is_valid else "" for page in cohort["html"]), COHORT_BYTES
        )
        for rows in text_slices(cohort["html"], COHORT_BYTES):
            chunk = cohort[rows].select(["page_id", "url"])
            yield chunk.append_column("text", pa.array(texts[rows], pa.string()))
