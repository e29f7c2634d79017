"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek 2011).

The first pass classifies each block independently by length, stop word density and link density. Long prose is good;
link lists, keyword lists and regions marked up as boilerplate are bad. Short blocks cannot be classified from their
text alone, so the second pass gives each the label of its nearest decided neighbour. Proximity in the DOM tree takes
precedence over reading order, which keeps an article's short closing lines and drops an adjacent ad.

Pages are processed independently, so there is no shuffle, and run time is linear in page length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, length

from ringfence.llm.frames import Columns, annotate
from ringfence.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    Block,
    Element,
    extract_blocks,
)

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# The most common function words in each language.
STOP_WORDS = {
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in ist mit "
    "nach nicht noch sich sie sind um und von war werden wie wird zu",
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was "
    "we were which will with you",
    "es": "a al como con de del el en es esta este ha la las le lo los más no o para pero por que se su sus un una y",
    "fr": "à au avec ce dans de des du elle en est et il la le les mais ne nous on par pas plus pour que qui se son "
    "sur un une vous",
}
# Headings that start a user comments section, in the same languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:readers?'? )?(?:comments?|responses?|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Ambiguous comment headings that can also be section titles within an article.
_COMMENT_SECTION_NAMES = frozenset("comment replies response responses".split())
# Labels displayed above ads.
_ADVERT_LABELS = frozenset(
    "advertisement anzeige publicidad publicité sponsored werbung".split()
)
_WORD_PATTERN = re.compile(r"\w+")
_BLOCKS_SCHEMA = (
    "blocks array<struct<text: string, first_label: string, kept: boolean>>"
)

# A neighbour's index and the depth of the two blocks' lowest common ancestor; (None, -1) if there is no neighbour.
_Neighbour = tuple[int | None, int]


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in code points.

    A block of at least ``long`` length is good if its stop word density reaches ``many_stop_words``, and bad if it is
    below ``some_stop_words``. Any other block is likely if it reaches both ``some_stop_words`` and ``short``. A page
    with a title, in a language that ``stop_words`` does not cover, is classified by length and link density only.
    """

    short: int = 70
    long: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Run :func:`label_blocks`, then add ``text`` (kept blocks joined by blank lines) and its length, ``n_chars``."""
    text = array_join(F.filter("blocks", lambda block: block["kept"])["text"], "\n\n")
    return (
        label_blocks(pages, rules)
        .withColumn("text", text)
        .withColumn("n_chars", length("text").cast("long"))
    )


def label_blocks(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``blocks`` column with the ``text``, ``first_label`` and ``kept`` flag of each block in ``html``.

    Only ``html`` is read, without truncation. Null, empty or markup-only HTML yields no blocks. Duplicate blocks and
    rows are preserved, an existing ``blocks`` column is overwritten, and empty input gives an empty result.
    """

    def label_page(html: str | None) -> list[tuple[str, str, bool]]:
        blocks = extract_blocks(html or "")
        labels = classify_blocks(blocks, rules)
        return list(
            zip(
                (block.text for block in blocks),
                labels,
                resolve_undecided_blocks(blocks, labels),
            )
        )

    def label_batch(html_batch: pa.Array) -> Columns:
        return [list(map(label_page, html_batch.to_pylist()))]

    return annotate(pages, label_batch, _BLOCKS_SCHEMA, source="html")


def classify_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[str]:
    """Return each block's first-pass label: ``GOOD`` or ``BAD`` if decided, otherwise ``LIKELY`` or ``SHORT``.

    If a region marked up as an article contains the title or most of the prose, blocks outside it are bad. Otherwise,
    blocks outside the smallest element containing both are bad. If no block is good, as in a brief news item, the
    highest-scoring undecided block is promoted to good.
    """

    def get_initial_labels(block_rules: BlockRules) -> list[str]:
        return [
            BAD if is_comment else _classify_block(block, block_rules)
            for block, is_comment in zip(blocks, comment_flags)
        ]

    def get_prose_length(labels: Sequence[str]) -> int:
        return sum(
            len(block.text)
            for block, label in zip(blocks, labels)
            if label in (GOOD, LIKELY)
        )

    comment_flags = list(_flag_comment_blocks(blocks))
    labels = get_initial_labels(rules)
    if GOOD not in labels and _find_title(blocks, labels) is not None:
        language_agnostic_labels = get_initial_labels(
            replace(rules, some_stop_words=0, many_stop_words=0)
        )
        if GOOD in language_agnostic_labels and get_prose_length(
            language_agnostic_labels
        ) > 2 * get_prose_length(labels):
            labels = language_agnostic_labels
    good_blocks = [
        (block, block.element.region == ARTICLE)
        for block, label in zip(blocks, labels)
        if label == GOOD
    ]
    has_title = any(
        in_article and block.element.tag == "h1" for block, in_article in good_blocks
    )
    if (
        has_title
        or sum(
            len(block.text) * (1 if in_article else -1)
            for block, in_article in good_blocks
        )
        > 0
    ):
        for i, block in enumerate(blocks):
            if block.element.region != ARTICLE and (
                has_title or block.element.tag != "h1"
            ):
                labels[i] = BAD
        for i in _find_blocks_outside_article(blocks, labels):
            labels[i] = BAD
    elif outside_indices := _find_blocks_outside_main_content(blocks, labels):
        for i, block in enumerate(blocks):
            if i in outside_indices:
                labels[i] = BAD
            elif labels[i] == BAD and not comment_flags[i]:
                labels[i] = _classify_block(block, rules, with_title=True)

    def score_block(i: int) -> tuple[bool, bool, bool]:
        return (
            blocks[i].element.region == ARTICLE,
            blocks[i].element.tag == "h1",
            labels[i] == LIKELY,
        )

    candidates = [
        i for i, label in enumerate(labels) if label != BAD and any(score_block(i))
    ]
    if GOOD not in labels and candidates:
        labels[max(candidates, key=lambda i: (score_block(i), len(blocks[i].text)))] = (
            GOOD
        )
    return labels


def resolve_undecided_blocks(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[bool]:
    """Return whether to keep each block, resolving undecided blocks from the previous and next decided ones.

    An undecided block is kept if both neighbours are good. Otherwise it must be inside the parent of a good block, and
    closer in the DOM tree to a good block than to a bad neighbour or the page boundary. A tie is enough for a likely
    block next to a good one. Headings before a good block and blocks in an article region need only a tie, and are
    exempt from the parent check.
    """
    signatures = [
        (block.element.parent, block.element.tag, block.element.classes)
        for block in blocks
    ]
    good_signatures = {
        signature for signature, label in zip(signatures, labels) if label == GOOD
    }
    contains_prose = {None: False} | {parent: True for parent, *_ in good_signatures}
    decided_neighbours = _find_neighbours(blocks, labels, (GOOD, BAD))
    good_neighbours = _find_neighbours(blocks, labels, (GOOD,))

    def should_keep(i: int) -> bool:
        element = blocks[i].element
        # A sibling with the same tag and classes counts as half a level closer than other siblings.
        matching_sibling_depth = element.depth - 0.5
        good_depth = max(
            *(depth for _, depth in good_neighbours[i]),
            matching_sibling_depth if signatures[i] in good_signatures else -1,
        )
        bad_depth, good_indices = -1, []
        for j, depth in decided_neighbours[i]:
            if j is not None and labels[j] == GOOD:
                good_indices.append(j)
            else:
                bad_depth = max(
                    bad_depth,
                    depth,
                    (
                        matching_sibling_depth
                        if j is not None and signatures[j] == signatures[i]
                        else 0
                    ),
                )
        if good_depth < bad_depth:
            return False
        is_prose_heading = element.tag in HEADING_TAGS and any(
            j > i for j in good_indices
        )
        if len(good_indices) == 2 or is_prose_heading or element.region == ARTICLE:
            return True
        return _lookup_nearest_ancestor(element, contains_prose) and (
            good_depth > bad_depth or (labels[i] == LIKELY and bool(good_indices))
        )

    return [
        label == GOOD or (label != BAD and should_keep(i))
        for i, label in enumerate(labels)
    ]


def _classify_block(block: Block, rules: BlockRules, with_title: bool = False) -> str:
    text = block.text
    in_article = block.element.region == ARTICLE
    if in_article and block.element.tag == "h1":
        return GOOD
    if block.element.region == FURNITURE or block.link_density > rules.max_link_density:
        return BAD
    if "©" in text and len(text) < rules.long and not in_article:
        return BAD
    if len(text) < rules.short:
        return (
            BAD
            if text.lower() in _ADVERT_LABELS and block.element.tag not in HEADING_TAGS
            else SHORT
        )
    words = _WORD_PATTERN.findall(text.lower())
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density < rules.some_stop_words:
        # Like keyword lists, code, tables and other languages lack stop words; only their location distinguishes them.
        return (
            BAD if len(text) >= rules.long and not (in_article or with_title) else SHORT
        )
    return (
        GOOD
        if len(text) >= rules.long and stop_word_density >= rules.many_stop_words
        else LIKELY
    )


def _find_title(blocks: Sequence[Block], labels: Sequence[str]) -> int | None:
    """Return the index of the first non-bad ``h1``, or else the last highest-ranked heading before any good block."""
    headings = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag in HEADING_TAGS and labels[i] != BAD
    ]
    first_good = labels.index(GOOD) if GOOD in labels else len(labels)
    leading_headings = (i for i in reversed(headings) if i < first_good)
    fallback = min(leading_headings, key=lambda i: blocks[i].element.tag, default=None)
    return next((i for i in headings if blocks[i].element.tag == "h1"), fallback)


def _find_blocks_outside_article(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[int]:
    """Return the indices of blocks outside the ``article`` element that contains the title, if there is one.

    This includes blocks in untitled nested or sibling articles, which are treated as teasers and comments. The part
    with the most text is exempt, since it may be the article body.
    """
    remaining = [block for block, label in zip(blocks, labels) if label != BAD]
    titled_articles = {
        block.element.article for block in remaining if block.element.tag == "h1"
    }
    if not titled_articles or None in titled_articles:
        return []
    length_by_article: Counter[Element | None] = Counter()
    for block in remaining:
        length_by_article[block.element.article] += len(block.text)
    main_articles = titled_articles | {
        max(length_by_article, key=length_by_article.get)
    }
    return [
        i
        for i, block in enumerate(blocks)
        if block.element.article not in main_articles
    ]


def _find_blocks_outside_main_content(
    blocks: Sequence[Block], labels: Sequence[str]
) -> set[int]:
    """Return the indices of blocks outside the smallest element that contains the title and most of the prose.

    The result is empty if there is no title or no prose. Later siblings with that element's tag and classes are exempt,
    since they may be further sections of the article.
    """
    title_idx = _find_title(blocks, labels)
    if title_idx is None:
        return set()
    shared_depths = [block.shared_depth for block in blocks]
    before = list(accumulate(shared_depths[title_idx:0:-1], min))
    after = accumulate(shared_depths[title_idx + 1 :], min)
    common_ancestor_depths = [
        *reversed(before),
        blocks[title_idx].element.depth,
        *after,
    ]
    length_by_depth: Counter[int] = Counter()
    for i, label in enumerate(labels):
        if label in (GOOD, LIKELY) and i != title_idx:
            length_by_depth[common_ancestor_depths[i]] += len(blocks[i].text)
    depths = sorted(length_by_depth, reverse=True)
    half_length = length_by_depth.total() / 2
    container_depth = next(
        (
            depth
            for depth, total in zip(
                depths, accumulate(map(length_by_depth.get, depths))
            )
            if total > half_length
        ),
        0,
    )

    def get_container_signature(element: Element) -> tuple[Element | None, str, str]:
        while element.depth > container_depth:
            element = element.parent
        return element.parent, element.tag, element.classes

    main_signature = get_container_signature(blocks[title_idx].element)
    is_section = False
    outside_indices = set()
    for i, block in enumerate(blocks):
        if i > title_idx and block.shared_depth < container_depth:
            is_section = get_container_signature(block.element) == main_signature
        if common_ancestor_depths[i] < container_depth and not is_section:
            outside_indices.add(i)
    return outside_indices


def _flag_comment_blocks(blocks: Iterable[Block]) -> Iterator[bool]:
    """Yield whether each block is in a comments section identified by its heading rather than by markup.

    The section extends at most to the next heading of the same or higher rank.
    """
    heading = None
    for text, _, element, shared_depth in blocks:
        is_heading = element.tag in HEADING_TAGS
        if heading and (
            shared_depth < heading.depth - 1
            or (is_heading and element.tag <= heading.tag)
        ):
            heading = None
        if (
            is_heading
            and element.tag != "h1"
            and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            if element.region is None or (
                element.region == ARTICLE and text.lower() not in _COMMENT_SECTION_NAMES
            ):
                heading = heading or element
        yield heading is not None


def _find_neighbours(
    blocks: Sequence[Block], labels: Sequence[str], target_labels: Sequence[str]
) -> list[tuple[_Neighbour, _Neighbour]]:
    """For each block, return the nearest preceding and following blocks with a label in ``target_labels``."""

    def scan(indices: range, offset: int) -> Iterator[_Neighbour]:
        last_match, depth = None, -1
        for i in indices:
            if last_match is not None:
                depth = min(depth, blocks[i + offset].shared_depth)
            yield last_match, depth
            if labels[i] in target_labels:
                last_match, depth = i, blocks[i].element.depth

    indices = range(len(blocks))
    return list(zip(scan(indices, 0), reversed(list(scan(indices[::-1], 1)))))


def _lookup_nearest_ancestor(
    element: Element | None, cache: dict[Element | None, bool]
) -> bool:
    """Return the value of ``element`` or its nearest ancestor in ``cache``, and cache it for each element visited."""
    visited = []
    while element not in cache:
        visited.append(element)
        element = element.parent
    cache |= dict.fromkeys(visited, cache[element])
    return cache[element]
