"""How many of a site's pages hold each line, and removal of the lines that too large a share of them hold.

Pages with equal content count once, so a page that was saved a thousand times
does not turn its own lines into boilerplate. Only hashes of lines are
shuffled, counted before they leave a task, so one site or line may hold any
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line is boilerplate where more than this share of a site's different pages hold it. A notice may stand on the
#: pages of one section or language only, which are often a few hundredths of a site ...
MAX_PAGE_SHARE = 0.01
#: ... and at least so many of them; fewer pages say nothing about the site.
MIN_PAGES = 10


def line_key(line: Column) -> Column:
    """A hash that lines share if they differ in letter case and outer white space only; NULL for a blank line."""
    bare = F.lower(F.trim(F.regexp_replace(line, r"^\s+|\s+$", "")))
    return F.when(bare != "", F.xxhash64(bare))


def text_lines(text: Column) -> Column:
    """The parts between line feeds, blank ones included; an empty array for NULL."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def page_shares(pages: DataFrame) -> DataFrame:
    """For each site and line key: n_pages, site_pages and first_page.

    ``pages`` has the columns page, site, content (equal for pages of equal
    text) and lines (array of line keys, NULL for blank lines). NULL is a site
    like any other. first_page is the smallest page identifier that has the line.
    """
    different = pages.groupBy("site", "content").agg(
        F.min("page").alias("page"), F.first(F.array_distinct(F.array_compact("lines"))).alias("lines"))
    totals = different.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    counts = different.select("site", "page", F.explode("lines").alias("line")).groupBy("site", "line").agg(
        F.count(F.lit(1)).alias("n_pages"), F.min("page").alias("first_page"))
    totals = totals.withColumnRenamed("site", "total_site")
    return counts.join(totals, F.col("site").eqNullSafe(F.col("total_site"))).drop("total_site")


def boilerplate_lines(pages: DataFrame, max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row a site that has boilerplate: boilerplate_site and an array of line keys.

    At most (lines on a page) / ``max_share`` keys fit in a site's array.
    """
    frequent = page_shares(pages).where(
        (F.col("n_pages") >= min_pages) & (F.col("n_pages") > F.col("site_pages") * F.lit(max_share)))
    return frequent.groupBy(F.col("site").alias("boilerplate_site")).agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(pages: DataFrame, page: str = "doc_id", site: str = "source", text: str = "text",
                     max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """All rows and columns of ``pages`` with boilerplate lines taken out of ``text``, plus ``n_dropped_lines``.

    Blank lines stay, NULL texts stay NULL, and a page that is all boilerplate
    becomes empty. An input column named n_dropped_lines is replaced.
    """
    keys = F.transform(text_lines(F.col(text)), line_key)
    found = boilerplate_lines(pages.select(
        F.col(page).alias("page"), F.col(site).alias("site"), F.xxhash64(text).alias("content"), keys.alias("lines")),
        max_share, min_pages)
    row = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                       F.col(site).alias("page_site"), F.col(text).alias("page_text"))
    held = row.join(found, F.col("page_site").eqNullSafe(F.col("boilerplate_site")), "left")
    kept = F.filter(text_lines(F.col("page_text")),
                    lambda line: ~F.coalesce(F.array_contains("boilerplate", line_key(line)), F.lit(False)))
    changed = held.withColumn("kept", F.when(F.col("boilerplate").isNotNull(), kept))
    new_text = F.when(F.col("page_text").isNull() | F.col("kept").isNull(), F.col("page_text")).otherwise(
        F.array_join("kept", "\n"))
    n_dropped = F.when(F.col("kept").isNull(), F.lit(0)).otherwise(
        F.size(text_lines(F.col("page_text"))) - F.size("kept"))
    return changed.select(
        *[new_text.alias(c) if c == text else F.col(f"row.`{c}`") for c in pages.columns if c != "n_dropped_lines"],
        n_dropped.cast("long").alias("n_dropped_lines"))
