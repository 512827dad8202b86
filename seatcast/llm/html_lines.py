"""Parse a web page into lines of visible text, one per block."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones, ordered from least likely (boilerplate) to most likely to contain the main text.
FURNITURE, BODY, MAIN, ARTICLE = range(4)
# Boilerplate levels, from weakest to strongest evidence: none, a partial name match, a full name
# match, or a boilerplate tag or hidden element.
_UNMARKED, _HINTED, _NAMED, _BARRED = range(4)

# HTML tags, grouped by how they affect text extraction.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header"
    " hr html main menu nav ol section summary table tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
# Words that only describe an element's position or layout.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container left links list main page posts primary right"
    " section site slot top wrap wrapper".split()
)

_TOKEN_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
      | <(?:[!?]|/)[^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A name like "has-sidebar" describes the surrounding layout, not the element itself.
_NAME_WORD_RE = re.compile(r"\b(?:has|no|with)[-_][a-z]+|[a-z]+")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none")
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """The text, tag and page zone of one block."""

    text: str
    tag: str
    zone: int


class _Element(NamedTuple):
    tag: str
    block: str
    region: int
    in_link: bool


class _Region(NamedTuple):
    """An element that may start a zone: it has a ``role`` or a boilerplate level (``doubt``)."""

    parent: int
    role: str | None
    doubt: int


class _Block(NamedTuple):
    tag: str
    parts: list[tuple[str, int]]
    only_links: bool


def _classify_element(tag: str, attrs: dict[str, str]) -> tuple[str | None, int]:
    if tag in ("html", "body"):
        return None, _UNMARKED
    if tag == "main" or "main" in attrs.get("role", ""):
        return "main", _UNMARKED
    role = tag if tag in ("article", "header") else None
    boilerplate_level = _HINTED * (tag == "form")
    is_hidden = "hidden" in attrs or _DISPLAY_NONE_RE.search(attrs.get("style", ""))
    if tag in _BOILERPLATE_TAGS or is_hidden:
        return role, _BARRED
    for attribute in attrs.keys() & {"class", "id", "role"}:
        for name in attrs[attribute].split():
            words = set(_NAME_WORD_RE.findall(name))
            role = role or ("header" if "header" in words else None)
            # Ids are often generated from heading text, which may contain boilerplate words.
            if words.isdisjoint(_BOILERPLATE_WORDS) or (
                attribute == "id" and tag in _HEADING_TAGS
            ):
                continue
            is_full_match = words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
            boilerplate_level = max(
                boilerplate_level,
                _NAMED if is_full_match else _HINTED * (attribute != "id"),
            )
    return role, boilerplate_level


def _find_article_containers(regions: list[_Region], blocks: list[_Block]) -> set[int]:
    """Return the ids of the regions that contain the article, even if named like boilerplate.

    Prefer an ``<article>`` with a headline. Otherwise use the first ``<article>``, unless it has
    less text than lies between the headline and its start. Fall back to the region with the most
    text.
    """
    article_ids, boilerplate_levels = [0], [_UNMARKED]
    for region_id, region in enumerate(regions[1:], start=1):
        article_ids.append(
            region_id if region.role == "article" else article_ids[region.parent]
        )
        boilerplate_levels.append(
            0
            if region.role == "main"
            else max(region.doubt, boilerplate_levels[region.parent])
        )
    region_sizes = Counter()
    article_sizes = Counter()
    lead_in_sizes = {}
    headline_regions = set()
    chars_since_headline = 0
    for block in blocks:
        for text, region in block.parts:
            if boilerplate_levels[region] < _BARRED and (size := len(text.strip())):
                region_sizes[region] += size
                article_sizes[article_ids[region]] += size
                lead_in_sizes.setdefault(article_ids[region], chars_since_headline)
                chars_since_headline += size * (
                    bool(headline_regions) and boilerplate_levels[region] < _NAMED
                )
                if block.tag == "h1":
                    headline_regions.add(region)
                    chars_since_headline = 0

    if titled_articles := {article_ids[region] for region in headline_regions} - {0}:
        min_level = min(boilerplate_levels[region] for region in titled_articles)
        return {
            region
            for region in titled_articles
            if boilerplate_levels[region] == min_level
        }
    candidate_articles = (
        region
        for region in article_sizes
        if region and boilerplate_levels[region] < _NAMED
    )
    first_article = min(
        candidate_articles, key=boilerplate_levels.__getitem__, default=0
    )
    if first_article and article_sizes[first_article] >= lead_in_sizes[first_article]:
        return {first_article}
    fallback_regions = (
        r
        for r in region_sizes
        if not article_ids[r]
        and (boilerplate_levels[r] < _NAMED or r in headline_regions)
    )
    return {max(fallback_regions, key=region_sizes.get, default=0)}


def _assign_zones(regions: list[_Region], blocks: list[_Block]) -> list[int]:
    """Return each region's zone. A secondary ``<article>`` is treated as a comment or teaser."""
    containers = _find_article_containers(regions, blocks)
    for region_id in range(len(regions) - 1, 0, -1):
        if region_id in containers:
            containers.add(regions[region_id].parent)
    zones = [BODY]
    for region_id, (parent, role, boilerplate_level) in enumerate(regions[1:], start=1):
        parent_zone = zones[parent]
        if role == "main":
            zones.append(max(parent_zone, MAIN))
        elif region_id in containers:
            zones.append(ARTICLE if role == "article" else parent_zone)
        else:
            is_boilerplate = (
                boilerplate_level
                or role == "article"
                or (role == "header" and parent_zone == BODY)
            )
            zones.append(FURNITURE if is_boilerplate else parent_zone)
    return zones


def _block_to_line(block: _Block, zones: list[int]) -> Line:
    """Convert a block to a line, dropping inline boilerplate such as a button in a paragraph."""
    zone = max(zones[region] for text, region in block.parts if text.strip())
    text = " ".join(
        "".join(text for text, region in block.parts if zones[region] >= zone).split()
    )
    is_menu = block.only_links and zone == BODY and any(map(str.isalnum, text))
    return Line(text, block.tag, FURNITURE if is_menu else zone)


class _PageParser:
    """Parser state: the stack of open elements, and the regions and blocks parsed so far."""

    def __init__(self):
        self.stack = [_Element("", "body", 0, False)]
        self.open = Counter()
        self.regions = [_Region(0, None, _UNMARKED)]
        self.blocks = []
        self.parts: list[tuple[str, int]] = []
        self.only_links = True

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self.parts.append((text, self.stack[-1].region))
        self.only_links &= self.stack[-1].in_link or not any(map(str.isalnum, text))

    def end_line(self) -> None:
        if any(text.strip() for text, _ in self.parts):
            self.blocks.append(
                _Block(self.stack[-1].block, self.parts, self.only_links)
            )
        self.parts, self.only_links = [], True

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if tag in _OPTIONAL_END_TAGS and self.stack[-1].block == tag:
                self.close(tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag == "svg" and raw_attrs.endswith("/")):
            return
        attrs = dict(_ATTRIBUTE_RE.findall(raw_attrs.lower())) if raw_attrs else {}
        (_, block, region, in_link), classification = self.stack[-1], _classify_element(
            tag, attrs
        )
        if any(classification):
            self.regions.append(_Region(region, *classification))
            region = len(self.regions) - 1
        in_link |= tag == "a" and "href" in attrs
        self.stack.append(
            _Element(tag, tag if tag in _BLOCK_TAGS else block, region, in_link)
        )
        self.open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        remaining = self.open[tag] - 1
        while self.open[tag] > max(remaining, 0):
            self.open[self.stack.pop().tag] -= 1


def parse_lines(markup: str) -> list[Line]:
    """Return non-blank blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for token in _TOKEN_RE.finditer(markup):
        if token.start() > position:
            parser.add_text(markup[position : token.start()])
        position = token.end()
        _, closing, tag, raw_attrs = token.groups()
        if tag:
            tag = tag.lower()
            if parser.parts and tag in _BLOCK_TAGS:
                parser.end_line()
            if closing:
                parser.close(tag)
            else:
                parser.start(tag, raw_attrs)
    parser.add_text(markup[position:])
    parser.end_line()
    zones = _assign_zones(parser.regions, parser.blocks)
    return [_block_to_line(block, zones) for block in parser.blocks]
