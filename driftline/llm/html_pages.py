"""Page-level heuristics for main content extraction. `site_templates` adds site-level boilerplate detection."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, compress

from driftline.llm.html_tree import TextBlock, Element, HtmlTree

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl table".split())
PROSE_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("p blockquote pre li dt dd thead tbody tr th td".split())
)

# Minimum sibling paragraphs and total characters to qualify as an article body, even if the comments are longer.
BODY_PARAGRAPHS = 3
BODY_LENGTH = 300


class Page:
    """A parsed HTML page. Its prose consists of the article's body text elements and their ancestors."""

    def __init__(self, html: str) -> None:
        tree = HtmlTree(html)
        self._blocks = tree.blocks
        self._elements = tree.elements
        self._spread_chrome()
        self._scope = self._find_scope()
        self._prose = self._find_prose()

    def subtrees(self) -> Iterator[tuple[Element, bool]]:
        """Yield `(element, is_prose)` for each element that contains text."""
        return (
            (element, element in self._prose)
            for element in self._elements[1:]
            if element.first < element.end
        )

    def main_text(self, templates: Sequence[Element] = ()) -> tuple[str, int]:
        """Return the main text with `templates` removed, and the number of template blocks removed.

        Some menus and ads repeat too rarely to be detected as templates, and comments never repeat. Blocks are
        therefore also filtered by their markup, links and position relative to the article.
        """
        keep_mask = [True] * len(self._blocks)
        removed_end = 0
        for node in map(self._box_of, templates):
            if node.end > removed_end:
                keep_mask[node.first : node.end], removed_end = [False] * (
                    node.end - node.first
                ), node.end
        content_mask = [
            keep_mask[i]
            and self._is_unmarked(i)
            and (not block.is_menu or block.owner in self._prose)
            for i, block in enumerate(self._blocks)
        ]
        article = (
            self._scope
            if self._scope.tag == "article"
            else self._around_title(content_mask)
        )
        blocks = compress(
            self._blocks[article.first : article.end],
            content_mask[article.first : article.end],
        )
        return " ".join(block.text for block in blocks), keep_mask.count(False)

    def _box_of(self, node: Element) -> Element:
        """Return the element to remove for a template node.

        A recurring heading, such as "Your replies", that opens a non-prose container removes the entire container.
        """
        parent = node.parent
        return (
            parent
            if node.tag in HEADINGS
            and parent.first == node.first
            and parent not in self._prose
            else node
        )

    def _around_title(self, content_mask: list[bool]) -> Element:
        """Return the smallest element containing the unique title and the body text, falling back to the scope."""
        titles = {
            block.owner
            for block in compress(self._blocks, content_mask)
            if block.owner.tag == "h1"
        }
        if len(titles) != 1:
            return self._scope
        offsets = [
            0,
            *accumulate(
                len(block.text) * keep
                for block, keep in zip(self._blocks, content_mask)
            ),
        ]
        counts, lengths = _count_sibling_blocks(compress(self._blocks, content_mask))
        body_containers = {
            key[0]
            for key in counts
            if counts[key] >= BODY_PARAGRAPHS and lengths[key] >= BODY_LENGTH
        }
        section_counts = Counter(
            _sibling_key(node)
            for node in self._elements
            if node.names or node.tag == "section"
        )

        (title,) = titles
        ancestor = title.parent
        title_length = offsets[title.end] - offsets[title.first]
        while ancestor is not self._scope:
            has_most_text = (
                2 * (offsets[ancestor.end] - offsets[ancestor.first])
                > offsets[-1] + title_length
            )
            if (has_most_text or ancestor in body_containers) and section_counts[
                _sibling_key(ancestor)
            ] < 2:
                break
            ancestor = ancestor.parent
        return ancestor

    def _spread_chrome(self) -> None:
        for element in self._elements[1:]:
            # Some layouts wrap the entire page in a form or in an element with a name like `sidebar-left`.
            if (
                element.is_chrome
                and element.holds_title
                and element.tag not in ("header", "nav")
            ):
                element.is_chrome = not self._holds_most(element)
            element.is_chrome = element.parent.is_chrome or (
                element.is_chrome and not element.holds_article
            )

    def _holds_most(self, element: Element) -> bool:
        return 2 * element.plain_length > self._elements[0].plain_length

    def _find_scope(self) -> Element:
        """Return the unique titled `<article>` or unique `<main>` element, falling back to the page root."""
        articles = [
            element
            for element in self._elements
            if element.tag == "article" and not element.is_chrome
        ]
        titled_articles = [article for article in articles if article.holds_title]
        mains = [element for element in self._elements if element.tag == "main"]
        return next(
            (matches[0] for matches in (titled_articles, mains) if len(matches) == 1),
            self._elements[0],
        )

    def _is_unmarked(self, block_idx: int) -> bool:
        """Check that a block is in scope and not boilerplate. The article title is allowed inside its own header."""
        owner = self._blocks[block_idx].owner
        is_title = owner.tag == "h1" and self._scope.parent is not None
        return self._scope.first <= block_idx < self._scope.end and (
            is_title or not owner.is_chrome
        )

    def _find_prose(self) -> set[Element]:
        """Collect the title, the sibling group with the most text, adjacent prose elements, and all their ancestors."""
        blocks = [block for i, block in enumerate(self._blocks) if self._is_unmarked(i)]
        _, lengths = _count_sibling_blocks(blocks)
        body_key = max(lengths, key=lengths.get, default=(None,))
        prose = {
            block.owner
            for block in blocks
            if block.owner.tag == "h1" or _sibling_key(block.owner) == body_key
        }
        for element in self._elements:
            is_candidate = element.tag in PROSE_TAGS and (
                element.plain_length or element.tag not in LISTS
            )
            if is_candidate and (
                element.parent in prose or element.parent in (body_key[0], self._scope)
            ):
                prose.add(element)
        for element in list(prose):
            while (element := element.parent) and element not in prose:
                prose.add(element)
        return prose


def _sibling_key(element: Element) -> tuple[Element | None, str, str]:
    return element.parent, element.tag, element.names


def _count_sibling_blocks(blocks: Iterable[TextBlock]) -> tuple[Counter, Counter]:
    """Count non-menu blocks and their characters, grouped by the owning element's parent, tag and class."""
    counts, lengths = Counter(), Counter()
    for block in blocks:
        if not block.is_menu:
            counts[_sibling_key(block.owner)] += 1
            lengths[_sibling_key(block.owner)] += len(block.text)
    return counts, lengths
