"""Extract features for each leaf block of a page from its ancestors, position and text."""

import re
from collections import Counter
from collections.abc import Collection
from enum import Enum

from tillroll.llm.html_blocks import Block, Element, Page

# Features derived from semantic markup, and absent from pages that have none.
BOILERPLATE = "markup:furniture"
IN_LANDMARK = "markup:in_landmark"
OUTSIDE_LANDMARK = "markup:outside_landmark"
CONTENT_NAME = "markup:content_name"

# Features available on any page.
IN_CORE = "in_core"
OUTSIDE_CORE = "outside_core"
IN_BODY = "in_body"
OUTSIDE_BODY = "outside_body"
MENU = "menu"
MOSTLY_LINKS = "mostly_links"
SMALL_PRINT = "small_print"

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright crumbs dialog "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice overlay pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget widgets".split()
)
# Tags and tokens that indicate the main content.
_LANDMARK_TAGS = ("article", "main")
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Tags that describe a section's purpose, where a non-semantic page would use a div.
_SEMANTIC_TAGS = frozenset("article aside footer header main nav section".split())

_SMALL_PRINT_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|subscribe|sign up|log in"
)
_MAX_SMALL_PRINT_CHARS = 300
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROOT_TAGS = frozenset(["page", "html", "body"])
_ANCESTOR_TAGS = _SEMANTIC_TAGS | set(
    "blockquote dl figure form li ol pre table ul".split()
)


class MarkupView(Enum):
    """How much markup features can use. Training on all views keeps a model from depending on it."""

    FULL = "as it is"
    UNDECLARED = "without names, and with a div for every tag that declares a purpose"
    DIVS = "without names, and with a div for every tag but headings"

    def tag(self, element: Element) -> str:
        """Return the element's tag as it appears in this view."""
        if self is MarkupView.FULL or element.tag in _HEADINGS:
            return element.tag
        return (
            "div"
            if self is MarkupView.DIVS or element.tag in _SEMANTIC_TAGS
            else element.tag
        )


def block_features(page: Page, view: MarkupView = MarkupView.FULL) -> list[list[str]]:
    """Return a list of features for each block."""
    context: dict[Element | None, frozenset[str]] = {None: frozenset()}
    for element in page.elements:
        ancestor_features = context[element.parent]
        own_features = _element_features(element, ancestor_features, page, view)
        context[element] = (
            ancestor_features | own_features if own_features else ancestor_features
        )

    candidates = {
        i: block
        for i, block in enumerate(page.blocks)
        if not context[block.element] & {BOILERPLATE, MENU}
    }
    core_elements = _collect_subtrees(page, _find_core_elements(candidates.values()))
    body_range = _find_body_range(
        {i: block for i, block in candidates.items() if block.element in core_elements}
    )
    landmark_elements = (
        _find_landmark_elements(page, candidates.values())
        if view is MarkupView.FULL
        else set()
    )
    is_flat = all(block.element in core_elements for block in page.blocks)
    page_features = []
    for i, block in enumerate(page.blocks):
        element = block.element
        features = [
            f"tag:{view.tag(element)}",
            *sorted(context[element]),
            *_text_features(block),
        ]
        is_in_core = i in body_range if is_flat else element in core_elements
        features.append(IN_CORE if is_in_core else OUTSIDE_CORE)
        features.append(IN_BODY if i in body_range else OUTSIDE_BODY)
        if landmark_elements:
            features.append(
                IN_LANDMARK if element in landmark_elements else OUTSIDE_LANDMARK
            )
        page_features.append(features)
    return page_features


def declared_labels(features: list[list[str]]) -> list[bool] | None:
    """Label each block as main content or not from the markup. Return None if no block is marked."""
    labels = [
        IN_LANDMARK in names and {BOILERPLATE, MENU}.isdisjoint(names)
        for names in features
    ]
    return labels if any(labels) else None


def _element_features(
    element: Element, ancestor_features: frozenset[str], page: Page, view: MarkupView
) -> set[str]:
    tag, features = view.tag(element), set()
    if element.tag in _ROOT_TAGS:
        return features
    if tag in _ANCESTOR_TAGS:
        features.add(f"in:{tag}")
    is_link_dense = element.link_chars + 3 * element.links >= 0.9 * element.chars
    if element.links >= 3 and is_link_dense and tag != "p" and not element.has_title:
        features.add(MENU)
    if view is MarkupView.FULL and _is_boilerplate(element, ancestor_features, page):
        features.add(BOILERPLATE)
    elif view is MarkupView.FULL and element.names & _CONTENT_NAMES:
        features.add(CONTENT_NAME)
    return features


def _is_boilerplate(
    element: Element, ancestor_features: frozenset[str], page: Page
) -> bool:
    markers = element.names & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS
    if not markers:
        return False
    has_content_name = not element.names.isdisjoint(_CONTENT_NAMES)
    if element.has_title and (
        element.tag in _LANDMARK_TAGS
        or has_content_name
        or ancestor_features & {"in:article", "in:main"}
    ):
        return False
    # Exempt layout wrappers, such as "content has-sidebar" or a form around the whole page.
    text_fraction = element.chars / max(page.elements[0].chars, 1)
    has_layout_name = has_content_name and markers == {"sidebar"}
    is_wrapper_candidate = element.has_title or element.tag == "form" or has_layout_name
    is_wrapper = text_fraction > 0.5 if is_wrapper_candidate else text_fraction == 1
    return not (is_wrapper and element.tag in ("div", "form"))


def _collect_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    elements = set(roots)
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _find_landmark_elements(page: Page, candidates: Collection[Block]) -> set[Element]:
    """Return the article or main subtrees that contain the title or over 20% of the candidate text."""
    total_chars = sum(len(block.text) for block in candidates)
    for tag in _LANDMARK_TAGS:
        landmarks = {element for element in page.elements if element.tag == tag}
        titled_landmarks = {element for element in landmarks if element.has_title}
        subtree_elements = _collect_subtrees(page, titled_landmarks or landmarks)
        landmark_chars = sum(
            len(block.text) for block in candidates if block.element in subtree_elements
        )
        if landmark_chars > (0 if titled_landmarks else total_chars / 5):
            return subtree_elements
    return set()


def _find_core_elements(candidates: Collection[Block]) -> set[Element]:
    """Find the element that directly contains the most body text, favouring one with the title."""
    scores: Counter[Element] = Counter()
    for block in candidates:
        container = block.element
        if container.parent and container.chars == len(block.text):
            container = container.parent
        for weight in (1.0, 0.4):
            if container is None or block.element.tag in _HEADINGS:
                break
            multiplier = (
                0.5 if container.tag in _ROOT_TAGS else 2 if container.has_title else 1
            )
            scores[container] += (
                weight * multiplier * (len(block.text) - block.link_chars)
            )
            container = container.parent
    return {element for element, _ in scores.most_common(1)}


def _find_body_range(core_blocks: dict[int, Block]) -> range:
    """Return the range of block indices that spans the article body.

    The range covers the blocks whose (tag, names) signature accounts for the most text, and starts
    at the preceding title if there is one.
    """

    def get_signature(block: Block) -> tuple:
        return block.element.tag, block.element.names

    char_counts: Counter[tuple] = Counter()
    for block in core_blocks.values():
        char_counts[get_signature(block)] += (
            0 if block.element.tag in _HEADINGS else len(block.text)
        )
    dominant_signature = max(char_counts, key=char_counts.get, default=None)
    indices = [
        i
        for i, block in core_blocks.items()
        if get_signature(block) == dominant_signature
    ]
    if not indices:
        return range(0)
    title_indices = (
        i for i in core_blocks if i < indices[0] and core_blocks[i].element.tag == "h1"
    )
    return range(max(title_indices, default=indices[0]), indices[-1] + 1)


def _text_features(block: Block) -> list[str]:
    text = block.text
    features = ["bias", f"words:{min((text.count(' ') + 1).bit_length(), 7)}"]
    if text[-1] in '.!?…。"”':
        features.append("ends_sentence")
    if block.link_chars:
        features.append(
            MOSTLY_LINKS if 2 * block.link_chars > len(text) else "some_links"
        )
    if len(text) <= _MAX_SMALL_PRINT_CHARS and _SMALL_PRINT_PATTERN.search(
        text.lower()
    ):
        features.append(SMALL_PRINT)
    return features
