"""Extract the main text of web pages using per-host wrapper induction.

1. Use each host's most common layout as its reference tree.
2. Align every page with that tree, which assigns each of its texts to one of the host's *slots*.
3. Count the texts per slot across all pages. Those that stay constant form the host's template.
4. Apply the wrapper (the tree and the template) to every page: drop the constant nodes and extract
   the region containing the varying slots as the content.

Variation alone cannot distinguish an article from reader comments or rotating ads, and gives no
signal for a single-page host. Elements that the markup identifies as boilerplate are also dropped.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    get,
    inline,
    lower,
    make_valid_utf8,
    regexp_extract,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fieldlore.llm.corpus import valid_utf8_text
from fieldlore.llm.dom import PROSE_TAGS, Block, Node, Page, parse
from fieldlore.llm.tree_matching import assign_slot_ids
from fieldlore.operators.frames import get_mode_per_key
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize
from fieldlore.sources.tasks import Record, map_records, pickle_module_by_value

# A slot is part of the template if at least this fraction of its values recur on other pages. This
# also catches rotating notices.
MIN_TEMPLATE_SLOT_RATIO = 0.5
# Values on at least this fraction of a host's pages go into one list attached to all its pages,
# which caps the list at 100 times the slots of an average page. Rarer values are joined only to the
# pages that contain them.
MIN_SLOT_VALUE_RATIO = 0.01
# Minimum fraction and number of pages for a single paragraph in a varying slot to be constant.
CONSTANT_PARAGRAPH_RATIO = 0.8
CONSTANT_PARAGRAPH_PAGES = 5

_OUTLINE_SCHEMA = """
    host string, page long, story long, layout string,
    texts array<struct<place: int, is_whole: boolean, text: long>>
"""
_SLOT_VALUE_KEY = ["host", "slot", "text"]
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text, seed) >> 1


def _non_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks that the markup does not identify as boilerplate.

    The markup is overridden for an element that wraps the whole page, such as a form: one that
    contains the main region, or a headline together with most of the text.
    """
    weights = page.totals([(block.node, block.weight) for block in page.blocks])
    headline_counts = page.totals(
        [(node, 1) for node in page.nodes if node.tag == "h1"]
    )
    paragraph_counts = page.totals(
        [(node, 1) for node in page.nodes if node.tag == "p"]
    )
    main_counts = page.totals([(node, 1) for node in page.nodes if node.role == "main"])
    boilerplate_nodes = set()
    for node in page.nodes:
        if node.parent in boilerplate_nodes:
            boilerplate_nodes.add(node)
        elif node.role == "furniture" or (
            node.role == "header" and not node.in_article
        ):
            has_most_text = (
                2 * weights[node] > weights[page.nodes[0]] and node.role != "header"
            )
            if not (
                main_counts[node]
                or (headline_counts[node] and paragraph_counts[node] and has_most_text)
            ):
                boilerplate_nodes.add(node)
    return [block for block in page.blocks if block.node not in boilerplate_nodes]


def _find_content_region(page: Page, blocks: list[Block]) -> Node:
    """Find the main content element by role, falling back to the headline and then text weight."""
    root = page.nodes[0]
    weights = page.totals([(block.node, block.weight) for block in blocks])
    headline_counts = page.totals(
        [(block.node, 1) for block in blocks if block.node.tag == "h1"]
    )
    for role in ("article", "main"):
        candidates = [
            node for node in page.nodes if node.role == role and node in weights
        ]
        region = max(
            candidates,
            key=lambda node: (node in headline_counts, weights[node]),
            default=None,
        )
        is_only_candidate = len(candidates) == 1 and not headline_counts
        if region and (
            region in headline_counts
            or is_only_candidate
            or 3 * weights[region] >= weights[root]
        ):
            return region

    body_blocks = [block for block in blocks if block.node.tag != "h1"]
    prose_weights = page.totals(
        [(block.node, block.weight) for block in body_blocks if block.node.in_prose]
    )
    if region := next((block.node for block in blocks if block.node.tag == "h1"), None):
        text_weights = (
            prose_weights
            if prose_weights[root]
            else page.totals([(b.node, b.weight) for b in body_blocks])
        )
        while region.parent and 5 * text_weights[region] <= text_weights[root]:
            region = region.parent
        return region
    region = root
    for node in page.nodes:
        has_most_text = 3 * weights[node] >= 2 * weights[region]
        has_most_prose = 5 * prose_weights[node] >= 4 * prose_weights[region] > 0
        if (
            node.parent is region
            and not node.in_prose
            and has_most_text
            and has_most_prose
        ):
            region = node
    return region


def _extract_content_text(page: Page, blocks: list[Block]) -> str:
    """Return the text of the content region and any sibling headline, excluding link lists."""
    region = _find_content_region(page, blocks)
    content_nodes = {region}
    for node in page.nodes:
        if node.parent in content_nodes or (
            node.tag == "h1" and node.parent is region.parent
        ):
            content_nodes.add(node)
    return " ".join(
        block.text
        for block in blocks
        if block.node in content_nodes
        and (
            5 * block.weight > len(block.text)
            or block.node.tag not in ("", "li", "div")
        )
    )


def _group_blocks_by_position(blocks: list[Block]) -> dict[int, list[Block]]:
    """Group blocks by their position in the layout."""
    blocks_by_position = defaultdict(list)
    for block in blocks:
        blocks_by_position[block.node.place].append(block)
    return blocks_by_position


def _join_block_text(blocks: list[Block]) -> str:
    return "\n".join(block.text for block in blocks)


def _extract_outlines(rows: Iterator[Record]) -> Iterator[Record]:
    """Yield each page's layout and text hashes. Duplicate articles share a ``story`` hash."""
    for row in rows:
        page = parse(row["html"])
        blocks, text_hashes = _non_boilerplate_blocks(page), set()
        for position, slot_blocks in _group_blocks_by_position(blocks).items():
            node = slot_blocks[0].node
            if not (node.in_article and page.layout[position][1] in PROSE_TAGS):
                text_hashes.add((position, True, _hash(_join_block_text(slot_blocks))))
            if node.tag == "p":
                text_hashes.update(
                    (position, False, _hash(block.text, 1)) for block in slot_blocks
                )
        article_hash = _hash(
            _join_block_text(
                [block for block in blocks if block.node.in_article] or blocks
            )
        )
        layout = json.dumps(page.layout)
        yield row | {
            "html": None,
            "story": article_hash,
            "layout": layout,
            "texts": list(text_hashes),
        }


def _make_cached_aligner() -> Callable[[str, str], list[int]]:
    """Return a memoized ``assign_slot_ids`` for JSON layouts, as most pages share a few layouts."""
    return lru_cache(256)(lambda *layouts: assign_slot_ids(*map(json.loads, layouts)))


def _align_layouts(rows: Iterator[Record]) -> Iterator[Record]:
    align = _make_cached_aligner()
    return (row | {"slots": align(row["layout"], row["reference"])} for row in rows)


def _learn_template(slot_texts: DataFrame, host_counts: DataFrame) -> DataFrame:
    """Return the ``slot`` and ``text`` hash of every constant node, given each page's texts."""
    slot_key = ["host", "slot", "is_whole"]
    value_counts = materialize(
        slot_texts.groupBy(*slot_key, "text").agg(count_distinct("story").alias("n"))
    )
    recurrence_ratios = value_counts.groupBy(*slot_key).agg(
        expr("sum(if(n > 1, n, 0)) / sum(n) AS recurring")
    )
    return lookup_join(
        lookup_join(value_counts.where("n > 1"), recurrence_ratios, slot_key),
        host_counts,
        "host",
    ).where(
        f"""if(is_whole,
               recurring >= {MIN_TEMPLATE_SLOT_RATIO},
               n >= greatest({CONSTANT_PARAGRAPH_PAGES}, {CONSTANT_PARAGRAPH_RATIO} * stories))"""
    )


def _with_host(pages: DataFrame) -> DataFrame:
    url = make_valid_utf8(col("url").cast("string"))
    return pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        lower(regexp_extract(url, _HOST_PATTERN, 1)).alias("host"),
        valid_utf8_text("html").alias("html"),
        xxhash64(valid_utf8_text("html")).alias("page"),
    )


def _build_outlines(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_host(pages).where("host != ''").select("host", "page", "html")
    )
    outlines = materialize(
        map_records(pages_with_host, _extract_outlines, _OUTLINE_SCHEMA, 512)
    )
    return outlines.withColumn("layout_id", xxhash64("layout"))


def _assign_slots(outlines: DataFrame, references: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``text`` hash of every ``page`` whose host has a reference tree."""
    layouts = outlines.select("host", "layout_id", "layout").distinct()
    layouts = lookup_join(layouts, references, "host", "inner")
    aligned = map_records(
        layouts, _align_layouts, "host string, layout_id long, slots array<long>", 512
    )
    return (
        lookup_join(outlines, materialize(aligned), ["host", "layout_id"], "inner")
        .select("host", "page", "story", "slots", inline("texts"))
        .withColumn("slot", get("slots", "place"))
    )


def _fit_wrappers(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the per-host wrappers and the slot texts they were learned from."""
    outlines = _build_outlines(pages)
    references = materialize(
        get_mode_per_key(outlines, ["host"], "layout").toDF("host", "reference")
    )
    slot_texts = _assign_slots(outlines, references)
    host_counts = outlines.groupBy("host").agg(count_distinct("story").alias("stories"))
    template_values = materialize(_learn_template(slot_texts, host_counts))
    is_common = expr(f"n >= {MIN_SLOT_VALUE_RATIO} * stories")
    template_json = to_json(collect_list(when(is_common, array("slot", "text"))))
    host_wrappers = lookup_join(
        template_values.groupBy("host").agg(template_json.alias("template")),
        references,
        "host",
    )
    rare_values = template_values.where(~is_common).select(*_SLOT_VALUE_KEY)
    return host_wrappers.unionByName(rare_values, allowMissingColumns=True), slot_texts


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn each ``host``'s ``template`` and ``reference`` tree, omitting hosts with no template.

    Each of a host's rare constant texts gets an extra row with only its ``slot`` and ``text``.
    Only hashes are shuffled, each distinct layout is aligned once, and counts are pre-aggregated
    before a shuffle, so no single task collects all the pages of a large host.
    """
    return _fit_wrappers(pages)[0]


def _drop_template_blocks(
    blocks: list[Block], slot_ids: list[int], template: frozenset
) -> list[Block]:
    """Filter out the blocks that belong to the template.

    Constant paragraphs are kept if they make up most of their slot, since that means the host's
    pages are near-duplicates of one article.
    """
    template_block_ids = set()
    for position, slot_blocks in _group_blocks_by_position(blocks).items():
        slot = slot_ids[position]
        matches = [
            block for block in slot_blocks if (slot, _hash(block.text, 1)) in template
        ]
        if (slot, _hash(_join_block_text(slot_blocks))) in template:
            template_block_ids.update(map(id, slot_blocks))
        elif 2 * len(_join_block_text(matches)) < len(
            _join_block_text(slot_blocks)
        ) or len(matches) == 1 < len(slot_blocks):
            template_block_ids.update(map(id, matches))
    return [block for block in blocks if id(block) not in template_block_ids]


def _extract_page_texts(rows: Iterator[Record]) -> Iterator[Record]:
    align = _make_cached_aligner()
    parse_template = lru_cache(256)(
        lambda template_json: frozenset(map(tuple, json.loads(template_json)))
    )
    for row in rows:
        page = parse(row["html"])
        blocks = _non_boilerplate_blocks(page)
        if row["template"]:
            slot_ids = align(json.dumps(page.layout), row["reference"])
            template = parse_template(row["template"])
            if row.get("rare"):
                template = template.union(map(tuple, row["rare"]))
            blocks = _drop_template_blocks(blocks, slot_ids, template)
        yield row | {"text": _extract_content_text(page, blocks)}


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Blocks are joined with spaces, with character references decoded and whitespace collapsed. By
    default, ``wrappers`` are induced from ``pages``. Null or empty HTML yields empty text, and long
    or deeply nested pages are parsed in full. Pages without a host are extracted using markup
    alone. Null IDs and duplicate rows are preserved. Duplicate articles count once towards the
    template, and ties for the reference layout go to the first in JSON sort order. Other columns
    are ignored, and empty input yields no rows.
    """
    slot_texts = None
    if wrappers is None:
        wrappers, slot_texts = _fit_wrappers(pages)
    host_wrappers = materialize(
        wrappers.where("template IS NOT NULL").drop("slot", "text")
    )
    rare_values = wrappers.where("slot IS NOT NULL").select(*_SLOT_VALUE_KEY)
    pages_with_wrappers = lookup_join(_with_host(pages), host_wrappers, "host")
    if not rare_values.isEmpty():
        if slot_texts is None:
            slot_texts = _assign_slots(
                _build_outlines(pages), host_wrappers.select("host", "reference")
            )
        grouped_matches = lookup_join(
            slot_texts, rare_values, _SLOT_VALUE_KEY, "inner"
        ).groupBy("host", "page")
        rare_by_page = materialize(
            grouped_matches.agg(collect_set(array("slot", "text")).alias("rare"))
        )
        pages_with_wrappers = lookup_join(
            lookup_join(_with_host(pages), rare_by_page, ["host", "page"]),
            host_wrappers,
            "host",
        )
    return map_records(
        pages_with_wrappers,
        _extract_page_texts,
        "page_id long, url string, text string",
        256,
    )


pickle_module_by_value(__name__)
