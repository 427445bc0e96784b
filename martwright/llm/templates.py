"""Extracts articles from web pages by removing each site's template.

Every element's subtree is hashed, Spark counts how many pages of a host contain each hash, and recurring subtrees are
removed. Duplicates of an article count as one page. Articles occasionally share a paragraph, so prose inside the
article container is removed only if it appears on nearly all of the site's pages.

Frequency counts cannot detect boilerplate that varies between pages, such as comments and rotating ads, or any on a
site with few pages. So elements that the markup identifies as boilerplate are also removed, as is anything outside a
declared <article> or <main> element.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martwright.llm.corpus import map_batches, map_texts, store, sanitize_text
from martwright.llm.markup import PROSE_TAGS, Block, Element, ParsedPage
from martwright.operators.joins import lookup, skew_join
from martwright.sources.feeds import read_input

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]+)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum distinct `pages` per host for a template subtree. Prose must also meet `prose_pages` and `prose_share`."""

    pages: int = 3
    prose_pages: int = 10
    prose_share: float = 0.9


def _with_descendants(page: ParsedPage, roots: Iterable[Element]) -> set[Element]:
    """Return the roots and all their descendants."""
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    ancestors = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _remove_boilerplate(page: ParsedPage) -> list[Block]:
    """Return non-boilerplate blocks. Wrappers of <h1> or <main> are exempt if in an article or over half of the page."""
    flagged = [
        element
        for element in page.elements
        if element.is_furniture and element.tag not in ("html", "body")
    ]
    headline_ancestors = _with_ancestors(
        element for element in page.elements if element.tag in ("h1", "main")
    )
    in_article = _with_descendants(
        page, (element for element in page.elements if element.tag == "article")
    )
    half_page = page.elements[0].characters / 2
    exempt = {
        element
        for element in headline_ancestors
        if element in in_article or element.characters > half_page
    }
    boilerplate = _with_descendants(
        page, (element for element in flagged if element not in exempt)
    )
    return [block for block in page.blocks if block.owner not in boilerplate]


def _find_main_container(blocks: Sequence[Block]) -> Element:
    """Return the container with the most non-link text, excluding text in nested containers."""
    text_lengths = Counter()
    for block in blocks:
        container = block.owner
        while container.tag in PROSE_TAGS:
            container = container.parent
        text_lengths[container] += len(block.text) - block.linked
    return text_lengths.most_common(1)[0][0]


def _select_article_blocks(
    page: ParsedPage, recurring: set[int], sitewide: set[int]
) -> list[Block]:
    """Return the blocks left after removing the site template, boilerplate and anything outside the article."""
    sitewide_elements = _with_descendants(
        page, (element for element in page.elements if element.digest in sitewide)
    )
    blocks = [
        block
        for block in _remove_boilerplate(page)
        if block.owner not in sitewide_elements
    ]
    if not blocks:
        return []
    unique_blocks = [
        block for block in blocks if block.owner.digest not in recurring
    ] or blocks
    semantic_roots = [
        element for element in page.elements if element.tag in ("article", "main")
    ]
    semantic_elements = _with_descendants(page, semantic_roots)
    candidates = (
        [block for block in group if block.owner in semantic_elements]
        for group in (unique_blocks, blocks)
    )
    body = _find_main_container(next(filter(None, candidates), unique_blocks))

    body_ancestors = _with_ancestors([body])
    roots = [element for element in semantic_roots if element in body_ancestors][-1:]
    article_elements = _with_descendants(page, roots or [body])
    exempt = body_ancestors | {
        element for element in article_elements if element.tag in PROSE_TAGS
    }
    template = _with_descendants(
        page,
        (
            node
            for node in page.elements
            if node.digest in recurring and node not in exempt
        ),
    )

    def is_article_block(block: Block) -> bool:
        is_link_list = 2 * block.linked > len(block.text)
        return (
            block.owner in article_elements
            if roots
            else not is_link_list or block.owner.tag == "h1"
        )

    return [
        block
        for block in blocks
        if block.owner not in template and is_article_block(block)
    ]


def _subtree_digests(batch: pa.RecordBatch) -> Iterator[Sequence]:
    content_hashes, subtrees = [], []
    for html, site in zip(
        batch["text"].to_pylist(), batch["site"].to_pylist(), strict=True
    ):
        page = ParsedPage(html, site)
        content_hashes.append(
            xxh3_64_intdigest(
                "\n".join(block.text for block in _remove_boilerplate(page)).encode()
            )
            >> 1
        )
        subtrees.append(list({element.digest for element in page.elements} - {0}))
    yield batch["page"], batch["site"], pa.array(content_hashes, pa.int64()), pa.array(
        subtrees, pa.list_(pa.int64())
    )


def _detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each page's subtree hashes that recur on its host (`recurring`) or are nearly sitewide (`everywhere`)."""
    schema = "page bigint, site bigint, content bigint, subtrees array<bigint>"
    digests = store(
        map_batches(
            pages.select("page", "site", "text").dropna(), _subtree_digests, schema
        )
    )
    deduped = store(
        digests.groupBy("site", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    counts = (
        deduped.select("site", F.explode("subtrees").alias("subtree"))
        .groupBy("site", "subtree")
        .count()
    )
    site_sizes = deduped.groupBy("site").agg(F.count("*").alias("site_pages"))
    is_sitewide = F.col("count") >= F.greatest(
        F.lit(thresholds.prose_pages), thresholds.prose_share * F.col("site_pages")
    )
    recurring = skew_join(
        counts.where(F.col("count") >= thresholds.pages), site_sizes, ["site"]
    )
    recurring = store(recurring.select("subtree", is_sitewide.alias("is_everywhere")))

    page_subtrees = skew_join(
        digests.select("page", F.explode("subtrees").alias("subtree")),
        recurring,
        ["subtree"],
    )
    sitewide = F.collect_set(F.when(F.col("is_everywhere"), F.col("subtree"))).alias(
        "everywhere"
    )
    return store(
        page_subtrees.groupBy("page").agg(
            F.collect_set("subtree").alias("recurring"), sitewide
        )
    )


def _compress(texts: pa.Array) -> list[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        pa.array(
            map(compressor.compress, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )
    ]


def _extract_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
    texts = []
    decompressor = zstandard.ZstdDecompressor()
    for row in batch.select(
        ["compressed", "site", "recurring", "everywhere"]
    ).to_pylist():
        page = ParsedPage(
            decompressor.decompress(row["compressed"]).decode(), row["site"] or 0
        )
        blocks = _select_article_blocks(
            page, set(row["recurring"] or ()), set(row["everywhere"] or ())
        )
        texts.append("\n".join(block.text for block in blocks))
    yield batch["page_id"], batch["url"], pa.array(texts), batch[
        "recurring"
    ].value_lengths().fill_null(0)


def extract_articles(
    pages: DataFrame, thresholds: TemplateThresholds | None = None
) -> DataFrame:
    """Return page_id, url, text and n_recurring_subtrees for every row of `pages` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Pages are never truncated. Null html, or html without an article, yields empty text. A page without a
    host has no template. Null and duplicate ids are passed through, and duplicate pages count once towards a template.
    If a page's articles tie in length, the first is used. Empty input yields no rows.
    """
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    pages = pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.xxhash64("page_id", "url", "html").alias("page"),
        F.when(host != "", F.shiftrightunsigned(F.xxhash64(host), 1)).alias("site"),
        sanitize_text("html").alias("text"),
    )
    # Compress pages before their only shuffle, the join with their subtree lists.
    compressed = map_texts(
        pages, _compress, "compressed binary", ["page_id", "url", "page", "site"]
    )
    joined = lookup(
        compressed,
        _detect_site_templates(pages, thresholds or TemplateThresholds()).hint(
            "shuffle_hash"
        ),
        "page",
    )
    passthrough_schema = pages.select("page_id", "url").schema.toDDL()
    return map_batches(
        joined,
        _extract_batch,
        f"{passthrough_schema}, text string, n_recurring_subtrees int",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, with its length in code points."""
    articles = extract_articles(read_input(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", length, "n_recurring_subtrees")
