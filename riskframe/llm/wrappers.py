"""Extract the main text of web pages by wrapper induction.

Pages from the same host share a template. Their DOM trees are aligned by simple tree matching (Yang, 1991) into a
merged tree of slots. Text that is constant across pages is boilerplate, and the article is the region whose slots vary
most. Each host's pages are hash-partitioned into cohorts of bounded size, and one wrapper is induced per cohort.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.llm.batches import text_of
from riskframe.llm.dom import FLOW_TAGS, HEADINGS, Node, parse
from riskframe.llm.frames import join_lookup
from riskframe.operators.lookup import estimate_hot_keys, salted_left_join
from riskframe.sources.workspace import materialize

COHORT_PAGES = 32

_TEMPLATE_TEXT_FRACTION = 0.8
_MIN_PAGES_FOR_TEMPLATE_PROSE = 8
_REGION_FRACTION = 0.6
_MAX_LINK_DENSITY = 0.8
_MIN_PAIRS_FOR_ARRAYS = 400
_MATCHING_CACHE_SIZE = 1 << 16

Matching = list[tuple[int, int, "Matching"]]


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Return one ``(id, url, text)`` row per page, with the article's blocks joined by blank lines in document order.

    Character references are decoded and whitespace within a block is collapsed to one space. Null or empty HTML
    produces empty text. A page is processed using only its own structure if it is the only page on its host, or if its
    URL is null or has no host. Duplicate articles count once, so they are not mistaken for boilerplate, and duplicate
    rows are preserved in the output. Other columns are ignored, and empty input produces no rows.

    The HTML is shuffled once. If any row occurs more than ``cohort_pages`` times, rows are first deduplicated map-side
    and the extracted text is joined back with a salted join. In both cases, duplicate rows do not affect the text.
    """
    host = F.lower(
        F.regexp_extract(url_col, r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    row_hash = F.xxhash64(id_col, url_col, html_col)
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        text_of(html_col).alias("html"),
        F.when(host != "", F.xxhash64(host)).otherwise(0).alias("host"),
        row_hash.alias("draw"),
    )
    duplicate_counts = rows.groupBy("host", "draw").agg(F.count("*").alias("copies"))
    host_stats = duplicate_counts.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts"),
        (F.max("copies") > cohort_pages).alias("crowded"),
    )
    sizes = materialize(host_stats.filter("cohorts > 1 OR crowded"))
    if sizes.filter("crowded").isEmpty():
        return (
            _extract_by_cohort(rows, sizes).drop("draw").toDF(id_col, url_col, "text")
        )

    join_key = F.struct("id", "url", "draw").alias("page")
    texts = _extract_by_cohort(rows.distinct(), sizes).select(join_key, "text")
    # Materialize the row ids so that a retried task assigns each duplicate the same salt.
    keys_df = materialize(
        rows.select(join_key, F.monotonically_increasing_id().alias("number"))
    )
    joined_df = salted_left_join(
        keys_df, texts, estimate_hot_keys(keys_df.select("page")), "number"
    )
    return joined_df.select("page.id", "page.url", "text").toDF(id_col, url_col, "text")


def _extract_by_cohort(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``(id, url, draw, text)`` for each row. ``sizes`` holds the cohort count for hosts with more than one."""
    joined_df = join_lookup(rows, sizes, "host", "draw")
    cohorts = joined_df.select(
        *rows.columns, F.zeroifnull(F.pmod("draw", "cohorts")).alias("cohort")
    )

    def extract(cohort: pa.Table) -> pa.Table:
        html_pages = cohort["html"].to_pylist()
        groups = (
            [html_pages]
            if cohort["host"][0].as_py()
            else [[html] for html in html_pages]
        )
        texts = [text for group in groups for text in extract_host_articles(group)]
        return cohort.select(["id", "url", "draw"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    schema = cohorts.select("id", "url", "draw").schema.add("text", StringType())
    return cohorts.groupBy("host", "cohort").applyInArrow(extract, schema)


def extract_host_articles(html_pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from one host's pages and apply it to each. Page order does not affect the extracted text."""
    trees = {html: parse(html) for html in sorted(set(html_pages))}
    wrapper = Wrapper(list(trees.values()))
    texts = {
        html: "\n\n".join(block.text for block in wrapper.content(tree))
        for html, tree in trees.items()
    }
    return [texts[html] for html in html_pages]


@dataclass(eq=False)
class Slot:
    """A node of the merged tree. Text slots count the articles that fill them, in total and per distinct text."""

    tag: str
    names: frozenset[str]
    children: list[Slot] = field(default_factory=list)
    in_prose: bool = False
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    characters: int = 0
    linked: int = 0

    def recurs(self, text: str) -> bool:
        return self.texts[text] >= max(2, _TEMPLATE_TEXT_FRACTION * self.pages)

    def is_constant(self, text: str) -> bool:
        """Return whether ``text`` is boilerplate in this slot.

        Plain headings and paragraphs need more occurrences, because a few articles may share one by chance.
        """
        return self.recurs(text) and (
            not self.in_prose or self.texts[text] >= _MIN_PAGES_FOR_TEMPLATE_PROSE
        )

    def weight(self) -> float:
        """Return the mean number of varying, non-link characters per page."""
        varying_chars = sum(
            len(text) * count
            for text, count in self.texts.items()
            if not self.recurs(text)
        )
        return (
            varying_chars * (1 - self.linked / self.characters) / self.pages
            if self.pages
            else 0.0
        )


class Wrapper:
    """The merged tree of a set of pages, with a mapping from each DOM node to its slot."""

    def __init__(self, pages: Sequence[Node]):
        self._slots: dict[Node, Slot] = {}
        root = Slot("body", frozenset())
        for page in pages:
            self._absorb(root, page, simple_tree_matching(root, page)[1])
        self._tally(pages)
        self._tally(self._distinct_articles(pages))

    def content(self, page: Node) -> list[Node]:
        """Return the article's non-boilerplate blocks, prepending the headline if it is outside the article region."""
        region = self._region(page)
        headings = {
            block
            for node in region.walk()
            if node.tag in HEADINGS
            for block in node.children
        }
        blocks = [
            block
            for block in region.blocks()
            if block in headings or not self._is_link_list(block)
        ]
        varying = [block for block in blocks if not self._is_constant(block)]
        # Treat a mostly constant article as a near-duplicate of the other pages rather than as boilerplate.
        if 2 * sum(len(block.text) for block in varying) < sum(
            len(block.text) for block in blocks
        ):
            slots = {self._slots[block] for block in varying}
            varying = [
                block
                for block in blocks
                if not slots or block in headings or self._slots[block] in slots
            ]
        return [*self._headline(page, region), *varying]

    def _absorb(self, slot: Slot, node: Node, matching: Matching) -> None:
        """Recursively merge ``node`` into ``slot``, adding slots for unmatched children."""
        self._slots[node] = slot
        matches = {
            run: (slot.children[child], submatching)
            for child, run, submatching in matching
        }
        added: dict[Slot | None, list[Slot]] = {}
        last_matched = None
        in_prose = node.tag in FLOW_TAGS and not node.names
        for run_index, (first, *others) in enumerate(_group_child_runs(node)):
            child, submatching = matches.get(run_index) or (
                Slot(first.tag, first.names, in_prose=in_prose),
                [],
            )
            if run_index in matches:
                last_matched = child
            else:
                added.setdefault(last_matched, []).append(child)
            self._absorb(child, first, submatching)
            for other in others:
                self._absorb(child, other, simple_tree_matching(child, other)[1])
        if added:
            slot.children = [
                item
                for old in (None, *slot.children)
                for item in (old, *added.get(old, ()))
                if item
            ]

    def _tally(self, pages: Sequence[Node]) -> None:
        """Recompute slot statistics and weights from ``pages``."""
        slots = set(self._slots.values())
        for slot in slots:
            slot.pages, slot.texts, slot.characters, slot.linked = 0, Counter(), 0, 0
        for page in pages:
            entries = {
                (self._slots[block], block.text, block.linked)
                for block in page.blocks()
            }
            for slot in {slot for slot, _, _ in entries}:
                slot.pages += 1
            for slot, text, link_chars in entries:
                slot.texts[text] += 1
                slot.characters += len(text)
                slot.linked += link_chars
        self._weights = {slot: slot.weight() for slot in slots}

    def _distinct_articles(self, pages: Sequence[Node]) -> list[Node]:
        """Drop pages whose article region mostly duplicates text from earlier pages."""
        distinct, seen = [], set()
        for page in pages:
            texts = {
                block.text
                for block in self._region(page).blocks()
                if not self._is_constant(block)
            }
            if not distinct or 2 * sum(map(len, texts - seen)) > sum(map(len, texts)):
                distinct.append(page)
            seen |= texts
        return distinct

    def _region(self, page: Node) -> Node:
        """Return the article region, which by default is the part of the page that varies most.

        If exactly one ``article`` element contains an ``h1``, prefer it when its body varies too, or when the varying
        text outside it is no longer than the article itself, as happens with duplicate articles.
        """
        articles = [node for node in page.walk() if node.tag == "article"]
        titled_articles = [
            node
            for node in articles
            if any(descendant.tag == "h1" for descendant in node.walk())
        ]
        if len(titled_articles) == 1:
            (article,) = titled_articles
            titles = {
                block
                for node in article.walk()
                if node.tag == "h1"
                for block in node.blocks()
            }
            body_varies = any(
                self._weights[self._slots[block]]
                for block in article.blocks()
                if block not in titles
            )
            if (
                body_varies
                or self._weight(page) - self._weight(article) <= article.size()
            ):
                return article
        return self._most_varying(page)

    def _most_varying(self, page: Node) -> Node:
        """Descend while a single container holds most of the varying text, or most of all text if nothing varies."""
        weight_fn = self._weight if self._weight(page) else Node.size
        region = page
        while region.tag != "article" and region.children:
            best = max(region.children, key=weight_fn)
            n_similar = sum(
                (child.tag, child.names) == (best.tag, best.names)
                for child in region.children
            )
            is_fragment = best.tag in FLOW_TAGS or (
                n_similar > 1 and bool(best.names or best.tag == "section")
            )
            has_prose = any(
                child.tag == "p" and weight_fn(child) for child in region.children
            )
            if (
                is_fragment
                or has_prose
                or weight_fn(best) < _REGION_FRACTION * weight_fn(region)
            ):
                break
            region = best
        return region

    def _headline(self, page: Node, region: Node) -> list[Node]:
        """Return the blocks of the last non-boilerplate ``h1`` before the region, unless the region has its own."""
        headline: list[Node] = []
        for node in (
            () if any(node.tag == "h1" for node in region.walk()) else page.walk()
        ):
            if node is region:
                break
            if node.tag == "h1":
                headline = [
                    block
                    for block in node.blocks()
                    if not self._slots[block].recurs(block.text)
                ] or headline
        return headline

    def _weight(self, node: Node) -> float:
        return sum(
            self._weights[slot]
            for slot in dict.fromkeys(map(self._slots.get, node.blocks()))
        )

    def _is_constant(self, block: Node) -> bool:
        return self._slots[block].is_constant(block.text)

    def _is_link_list(self, block: Node) -> bool:
        slot = self._slots[block]
        return slot.linked > _MAX_LINK_DENSITY * slot.characters


def simple_tree_matching(slot: Slot, node: Node) -> tuple[int, Matching]:
    """Find the maximum alignment of two trees that preserves sibling order and ancestry.

    Returns the score and a matching from the children of ``slot`` to the child runs of ``node``. Matched nodes must
    have the same tag, and score double if their names are also equal. Sibling lists are never truncated.
    """
    if slot.tag != node.tag or (
        slot.names != node.names and slot.names.isdisjoint(node.names)
    ):
        return 0, []
    score = 1 + (slot.names == node.names)
    run_heads = [run[0] for run in _group_child_runs(node)]
    if not slot.children or not run_heads:
        return score, []
    if len(slot.children) * len(run_heads) >= _MIN_PAIRS_FOR_ARRAYS:
        matches = _align_long_lists(slot.children, run_heads)
    else:
        pairs = [
            [simple_tree_matching(child, head) for head in run_heads]
            for child in slot.children
        ]
        path = _best_path([[subscore for subscore, _ in row] for row in pairs])
        matches = [(row, col, *pairs[row][col]) for row, col in path]
    return score + sum(subscore for _, _, subscore, _ in matches), [
        (row, col, sub) for row, col, _, sub in matches
    ]


def _align_long_lists(
    slots: list[Slot], nodes: list[Node]
) -> list[tuple[int, int, int, Matching]]:
    """Return the matched siblings with their scores and matchings. Each pair of subtree shapes is scored only once."""
    (rows, slot_shapes), (columns, node_shapes) = _group_by_shape(
        slots
    ), _group_by_shape(nodes)

    @lru_cache(_MATCHING_CACHE_SIZE)
    def match_shapes(slot_shape_id: int, node_shape_id: int) -> tuple[int, Matching]:
        return simple_tree_matching(
            slot_shapes[slot_shape_id], node_shapes[node_shape_id]
        )

    dims = (len(slot_shapes), len(node_shapes))
    column_indices = np.array(columns)
    scores = np.fromiter(
        (match_shapes(*shape_ids)[0] for shape_ids in np.ndindex(dims)), np.int32
    ).reshape(dims)
    path = _best_long_path(
        lambda row: scores[rows[row]].take(column_indices), len(rows), len(columns)
    )
    return [(row, col, *match_shapes(rows[row], columns[col])) for row, col in path]


def _group_by_shape(trees: Sequence[Slot | Node]) -> tuple[list[int], list]:
    """Return each tree's shape id and one representative tree per shape."""
    id_by_shape: dict[tuple, int] = {}
    shape_ids = [
        id_by_shape.setdefault(_shape_key(tree), len(id_by_shape)) for tree in trees
    ]
    return shape_ids, list(dict(zip(shape_ids, trees, strict=True)).values())


def _shape_key(tree: Slot | Node) -> tuple:
    """Build a hashable key from the parts of a tree that affect matching."""
    children = (
        tree.children
        if isinstance(tree, Slot)
        else [run[0] for run in _group_child_runs(tree)]
    )
    return tree.tag, tree.names, *map(_shape_key, children)


def _best_long_path(
    get_scores: Callable[[int], np.ndarray], height: int, width: int
) -> list[tuple[int, int]]:
    """Compute ``_best_path`` without the full DP table by checkpointing a few rows and recomputing the rest."""

    def compute_dp_row(row: int, next_row: np.ndarray) -> np.ndarray:
        candidates = np.append(
            np.maximum(next_row[:-1], next_row[1:] + get_scores(row)), next_row[-1]
        )
        return np.maximum.accumulate(candidates[::-1])[::-1]

    stride = math.isqrt(height)
    best = np.zeros(width + 1, np.int32)
    checkpoints = {height: best}
    for row in reversed(range(height)):
        best = compute_dp_row(row, best)
        if row % stride == 0:
            checkpoints[row] = best

    path, col = [], 0
    for start in range(0, height, stride):
        rows = range(start, min(start + stride, height))
        table = {rows.stop: checkpoints[rows.stop]}
        for row in reversed(rows):
            table[row] = compute_dp_row(row, table[row + 1])
        for row in rows:
            current_row, next_row, scores = table[row], table[row + 1], get_scores(row)
            while current_row[col]:
                if scores[col] and current_row[col] == next_row[col + 1] + scores[col]:
                    path.append((row, col))
                    col += 1
                    break
                if current_row[col] == next_row[col]:
                    break
                col += 1
    return path


def _best_path(scores: list[list[int]]) -> list[tuple[int, int]]:
    """Return the highest-scoring path of cells with strictly increasing rows and columns. Ties go to earlier cells."""
    height, width = len(scores), len(scores[0])
    best = [[0] * (width + 1) for _ in range(height + 1)]
    for row in reversed(range(height)):
        current_row, next_row = best[row], best[row + 1]
        for col in reversed(range(width)):
            current_row[col] = max(
                next_row[col],
                current_row[col + 1],
                next_row[col + 1] + scores[row][col],
            )
    path, row, col = [], 0, 0
    while best[row][col]:
        if (
            scores[row][col]
            and best[row][col] == best[row + 1][col + 1] + scores[row][col]
        ):
            path.append((row, col))
            row, col = row + 1, col + 1
        elif best[row][col] == best[row + 1][col]:
            row += 1
        else:
            col += 1
    return path


def _group_child_runs(node: Node) -> list[list[Node]]:
    """Group children into runs, so consecutive paragraphs or list items with the same tag and names share one slot."""
    groups = groupby(
        node.children,
        lambda child: (child.tag, child.names) if child.tag in FLOW_TAGS else child,
    )
    return [list(run) for _, run in groups]
