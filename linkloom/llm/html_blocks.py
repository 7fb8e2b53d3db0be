"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM tree."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Region types, inferred from the enclosing markup. DOUBTFUL text is a fallback for pages with no other text: some sites
# wrap everything in a form, and an article inside boilerplate is a comment or a teaser unless an end tag is missing.
BOILERPLATE, DOUBTFUL, UNMARKED, CONTENT, ARTICLE = range(5)
# A boilerplate keyword in a label does not set the region, but raises the boilerplate score (``suspicion``) of the
# element's subtree. The increase is smaller if another label indicates content, as in "post comments-open".
CLEAR, DISPUTED, SUSPECT = range(3)

# HTML tags grouped by their role in text extraction.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rb ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist label object rp rt select svg template video".split()
)
_BOILERPLATE_TAGS = set("address aside dialog footer header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

# Keywords commonly used in class, id and role attributes to identify page sections.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_STATE_WORDS = set("category has is layout no tag with without".split())
_WRAPPER_WORDS = {"content", "sidebar", "wrap"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |reader )?comments( \(\d+\))?|\d+ replies|leave a (reply|comment)"
)
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element and its ``tag``. Inline elements inherit ``name`` and tree position from the enclosing block."""

    tag: str
    name: str
    number: int
    parent: int
    depth: int
    region: int
    suspicion: int
    in_link: bool
    unseen: bool


class Block(NamedTuple):
    """A run of text between block-level tags.

    Attributes:
        link_share: the link density, i.e. the fraction of characters inside links.
        distance: the DOM tree distance from the previous block.
    """

    text: str
    element: Element
    link_share: float
    distance: int


def page_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(page)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element("", "", 0, 0, 0, UNMARKED, CLEAR, False, False)]
        self._open_tags = Counter()
        self._texts, self._linked = [], 0
        self._elements = self._last_depth = self._least_depth = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._texts.append(text)
            self._linked += len(text) * element.in_link

    def end_block(self) -> None:
        if not self._texts:
            return
        raw_text = "".join(self._texts)
        element = self._open[-1]
        if text := " ".join(raw_text.split()):
            if (
                element.tag in _HEADING_TAGS
                and element.tag != "h1"
                and _COMMENTS_HEADING_PATTERN.fullmatch(text)
            ):
                # After a comments heading, the rest of the parent element is user comments rather than main content.
                self._open[-2:] = (
                    enclosing._replace(region=BOILERPLATE)
                    for enclosing in self._open[-2:]
                )
                element = self._open[-1]
            distance = self._last_depth + element.depth - 2 * self._least_depth
            self.blocks.append(
                Block(text, element, min(self._linked / len(text), 1.0), distance)
            )
            self._last_depth = self._least_depth = element.depth
        self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        region, boilerplate_score, hidden = (
            _parse_attributes(tag, attributes)
            if attributes
            else (UNMARKED, CLEAR, False)
        )
        if tag in _INLINE_TAGS or tag in _IGNORED_TAGS:
            if tag == "a":
                self.close(tag)
            _, *block_fields, in_link, parent_hidden = self._open[-1]
            hidden = (
                hidden
                or parent_hidden
                or tag in _IGNORED_TAGS
                or (boilerplate_score == SUSPECT and not self._open_tags["pre"])
            )
            self._open.append(
                Element(
                    tag,
                    *block_fields,
                    in_link or (tag == "a" and "href" in attributes.lower()),
                    hidden,
                )
            )
        else:
            self._open_block(tag, region, boilerplate_score, hidden)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _open_block(
        self, tag: str, label_region: int, boilerplate_score: int, hidden: bool
    ) -> None:
        if not self._open[-1].unseen:
            self.end_block()
            self.close("p")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent = self._open[-1]
        region = _resolve_region(
            tag, label_region, parent.region, in_form=self._open_tags["form"] > 0
        )
        if (
            tag in _HEADING_TAGS
            and parent.name == "header"
            and self._open[-2].region >= CONTENT
        ):
            region = _resolve_region(tag, label_region, self._open[-2].region)
        self._elements += 1
        boilerplate_score = (
            CLEAR if tag == "main" else parent.suspicion + boilerplate_score
        )
        block_fields = (
            tag,
            self._elements,
            parent.number,
            parent.depth + 1,
            region,
            boilerplate_score,
        )
        self._open.append(
            Element(tag, *block_fields, parent.in_link, parent.unseen or hidden)
        )

    def _pop(self) -> str:
        element = self._open[-1]
        if element.tag not in _INLINE_TAGS and not element.unseen:
            self.end_block()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        self._least_depth = min(self._least_depth, self._open[-1].depth)
        return element.tag


def _resolve_region(
    tag: str, label_region: int, parent_region: int, in_form: bool = False
) -> int:
    """Resolve an element's region from its tag, the region implied by its labels, and its parent's region."""
    if tag == "main":
        return max(parent_region, CONTENT)
    if tag == "article" and parent_region == BOILERPLATE:
        return DOUBTFUL
    if tag in _BOILERPLATE_TAGS or parent_region == BOILERPLATE:
        return BOILERPLATE
    if tag == "form":
        return DOUBTFUL
    if parent_region == DOUBTFUL and not in_form:
        return DOUBTFUL
    if tag == "article":
        return ARTICLE
    return max(parent_region, CONTENT) if label_region == CONTENT else parent_region


def _parse_attributes(tag: str, attributes: str) -> tuple[int, int, bool]:
    """Return the region and boilerplate score implied by an element's classes, id and role, and whether it is hidden.

    Ignores page-level labels, which do not identify a section, and heading ids, which only repeat the heading text.
    """
    regions, hidden = set(), False
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(
        "" if tag in ("html", "body") else attributes
    ):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in _HEADING_TAGS
        ):
            regions.update(map(_region_from_label, value.split()))
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hidden = True
    region, boilerplate_score = (
        (CONTENT, DISPUTED) if CONTENT in regions else (UNMARKED, SUSPECT)
    )
    return region, boilerplate_score if BOILERPLATE in regions else CLEAR, hidden


def _region_from_label(label: str) -> int:
    words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(label)}
    if words & _STATE_WORDS or words >= _WRAPPER_WORDS:
        return UNMARKED
    if words & _BOILERPLATE_WORDS:
        return BOILERPLATE
    return CONTENT if words & _CONTENT_WORDS else UNMARKED
