"""Extract the main text of web pages by removing each site's template.

Every block-level subtree of every page is hashed, and Spark counts the hashes per host. A subtree
that recurs on many of a host's pages is removed as template, regardless of its tag or class.

Recurrence cannot detect boilerplate that differs on every page, such as ads and reader comments, or
any boilerplate on a host with few pages. Elements marked up as boilerplate are therefore removed too.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    size,
    unhex,
    when,
)
from xxhash import xxh64_intdigest

from changeloom.frames import ensure_parallelism
from changeloom.llm.html_outline import ARTICLE, BODY, Block, Outline
from changeloom.llm.lookups import LookupTable
from changeloom.llm.texts import replace_invalid_utf8, text_or_empty
from changeloom.sources.folders import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_fraction: float = 0.5,
    min_article_fraction: float = 0.9,
    min_section_pages: int = 100,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text`, one block per line, for each row of `pages`.

    Character references are decoded and whitespace within a block is collapsed to one space. See
    `find_site_templates` for the arguments. A null or empty `html` gives an empty text, and a page
    whose `url` has no host has no template. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows
    are preserved, other columns are ignored, and empty input gives an empty result.
    """

    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(Outline(html.as_py()), set(template.as_py() or ()))
            for html, template in zip(htmls, templates)
        )
        return pa.array(texts, pa.string())

    outlines = materialize(_parse_outlines(pages))
    recurring = _find_recurring_subtrees(
        outlines, min_pages, min_fraction, min_article_fraction, min_section_pages
    )
    templates = LookupTable(recurring, ["host", "digest"])
    candidates = outlines.select(
        "host", "html_digest", explode("readable").alias("digest")
    )
    page_templates = (
        templates.join_to(candidates, "html_digest", "left_semi")
        .groupBy("host", "html_digest")
        .agg(collect_set("digest").alias("template"))
    )
    joined = LookupTable(page_templates, ["host", "html_digest"]).join_to(
        _with_host_and_digest(pages), "page_id"
    )
    text = arrow_udf(extract, "string")("html", "template")
    return joined.select("page_id", "url", text.alias("text"))


def find_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_fraction: float = 0.5,
    min_article_fraction: float = 0.9,
    min_section_pages: int = 100,
) -> DataFrame:
    """Return the `host` and `digest` of each subtree that recurs on a host.

    A subtree recurs if it appears on at least `min_pages` of the host's pages, and on either
    `min_fraction` or `min_section_pages` of them; the latter detects the template of one section of
    a large site. Articles may legitimately share a line, so a subtree inside an article must reach
    both twice `min_pages` and `min_article_fraction`. Pages with the same text count once;
    otherwise a duplicated article would be classified as template.
    """
    return _find_recurring_subtrees(
        _parse_outlines(pages),
        min_pages,
        min_fraction,
        min_article_fraction,
        min_section_pages,
    )


def _find_recurring_subtrees(
    outlines: DataFrame,
    min_pages: int,
    min_fraction: float,
    min_article_fraction: float,
    min_section_pages: int,
) -> DataFrame:
    # Add a null sentinel digest to every page, so that its count is the host's page count.
    digests = concat("in_article", "plain", array(lit(None)))
    occurrences = outlines.select(
        "host", "page", size("in_article").alias("inner"), posexplode(digests)
    ).selectExpr("host", "page", "col AS digest", "pos < inner AS in_article")
    counts = materialize(
        occurrences.groupBy("host", "digest", "in_article")
        .agg(count_distinct("page").alias("pages"))
        .filter(
            col("pages") >= when(col("in_article"), 2 * min_pages).otherwise(min_pages)
        )
    )
    host_sizes = counts.filter("digest IS NULL").select(
        "host", col("pages").alias("host_pages")
    )
    threshold = when(col("in_article"), min_article_fraction).otherwise(min_fraction)
    meets_fraction = col("pages") / col("host_pages") >= threshold
    meets_count = ~col("in_article") & (col("pages") >= min_section_pages)
    return (
        LookupTable(host_sizes, ["host"])
        .join_to(counts, "digest")
        .filter(col("digest").isNotNull() & (meets_fraction | meets_count))
        .select("host", "digest")
    )


def extract_page_text(page: Outline, template_digests: Collection[int] = ()) -> str:
    """Remove template and boilerplate blocks and return the text of the highest remaining zone."""
    blocks, position = [], 0
    template_ranges = sorted(
        (subtree.first, subtree.end)
        for subtree in page.subtrees
        if subtree.digest in template_digests
    )
    for first, end in template_ranges:
        blocks += page.blocks[position:first]
        position = max(position, end)
    blocks += page.blocks[position:]
    blocks = list(filter(_is_content_candidate, blocks))
    content_blocks = [block for block in blocks if not block.in_furniture] or blocks
    zone = max((block.zone for block in content_blocks), default=BODY)
    return "\n".join(block.text for block in content_blocks if block.zone == zone)


def _is_content_candidate(block: Block) -> bool:
    """Return whether a block's markup allows it to be main text. Other blocks never affect it."""
    if block.only_links and block.zone != ARTICLE:
        return False
    # Some sites wrap the whole page in a form, or in an element that is named like boilerplate.
    return not block.in_furniture or (
        block.zone != BODY and not block.in_zone_furniture
    )


def _with_host_and_digest(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST, 1)).alias("host")
    html = replace_invalid_utf8(text_or_empty("html")).alias("html")
    pages_with_host = ensure_parallelism(pages.select("page_id", "url", host, html))
    return pages_with_host.withColumn("html_digest", unhex(sha2("html", 256)))


def _parse_outlines(pages: DataFrame) -> DataFrame:
    schema = (
        "host string, html_digest binary, page long, "
        "plain array<long>, in_article array<long>, readable array<long>"
    )
    pages_with_host = _with_host_and_digest(pages).filter("host != ''")
    return pages_with_host.select("host", "html_digest", "html").mapInArrow(
        _extract_subtree_digests, schema
    )


def _extract_subtree_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each page's text hash and subtree digests.

    `readable` holds the subset of digests whose removal can change the page's text.
    """
    for batch in batches:
        text_hashes = []
        non_article = []
        in_article = []
        readable = []
        for html in batch["html"]:
            page = Outline(html.as_py())
            text_hashes.append(xxh64_intdigest(extract_page_text(page).encode()) >> 1)
            non_article.append(
                {subtree.digest for subtree in page.subtrees if subtree.zone != ARTICLE}
            )
            in_article.append(
                {subtree.digest for subtree in page.subtrees if subtree.zone == ARTICLE}
            )
            prefix_counts = list(
                accumulate(map(_is_content_candidate, page.blocks), initial=0)
            )
            readable.append(
                {
                    subtree.digest
                    for subtree in page.subtrees
                    if prefix_counts[subtree.end] > prefix_counts[subtree.first]
                }
            )
        digest_sets = {
            "plain": non_article,
            "in_article": in_article,
            "readable": readable,
        }
        digests = (
            pa.array(values, pa.list_(pa.int64())) for values in digest_sets.values()
        )
        columns = [
            batch["host"],
            batch["html_digest"],
            pa.array(text_hashes, pa.int64()),
            *digests,
        ]
        yield pa.record_batch(columns, ["host", "html_digest", "page", *digest_sets])
