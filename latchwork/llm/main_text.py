"""Select the wrapper slots that make up a page's article.

The article is the element whose prose varies between pages, is long on average and has low link
density. The statistics are site-wide, so a very short article is still found next to a long ad or
comment, and static template text is excluded.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

from latchwork.llm.html_names import names_furniture, is_layout_label
from latchwork.llm.html_tree import HEADING_TAGS, ROOT, TEXT, Node
from latchwork.llm.wrappers import GROUP_LABELS, PROSE, Term, flatten_terms

_STATIC_TEXT_WEIGHT = 0.05
_LIST_ITEM_WEIGHT = 0.3
_MARKED_BONUS = 20.0
_HEADLINE_BONUS = 4.0

# Text is treated as static template text once it has matched unchanged this many times.
_MIN_STATIC_MATCHES = 4


def select_main_text(wrapper: Term) -> str:
    """Return the article text from the blocks in ``wrapper``, one block per line."""
    return "\n".join(block.text for block in _Page(wrapper).article())


class _Page:
    """A wrapper populated with one page's blocks, plus aggregate statistics for each term."""

    def __init__(self, wrapper: Term):
        self._root = wrapper
        self._parent: dict[Term, Term] = {}
        self._weight: dict[Term, float] = {}
        self._own_weight: dict[Term, float] = {}
        self._in_page: set[Term] = set()
        self._headed: set[Term] = set()
        terms = flatten_terms(wrapper)
        # If a site has only one page, or duplicates of it, static text does not imply a template.
        self._has_many_articles = wrapper.digest is None and _longest_text_varies(terms)
        for term in reversed(terms):
            self._sum_up(term)

    def article(self) -> list[Node]:
        """Return the article's blocks in document order."""
        scores = dict(self._candidates())
        region = self._widen(max(scores, key=scores.get))
        parts = [region, *self._companions(region)]
        blocks = [block for part in parts for block in self._content(part, region)]
        if blocks:
            blocks += self._headline(region, min(block.place for block in blocks))
        return sorted(blocks, key=lambda block: block.place)

    def _sum_up(self, term: Term) -> None:
        non_link_chars = term.characters - term.linked
        if _is_static_text(term):
            self._weight[term] = _STATIC_TEXT_WEIGHT * non_link_chars
        elif term.label == TEXT:
            self._weight[term] = non_link_chars
        else:
            self._weight[term] = sum(map(self._weight.get, term.children))
        content_children = (
            child for child in term.children if not names_furniture(child.label)
        )
        content_weight = sum(map(self._own_weight.get, content_children))
        self._own_weight[term] = (
            self._weight[term] if term.label == TEXT else content_weight
        )
        if term.blocks or not self._in_page.isdisjoint(term.children):
            self._in_page.add(term)
        is_headline = term.tag == "h1" and not (
            self._has_many_articles and _is_static_text(term)
        )
        if is_headline or not self._headed.isdisjoint(term.children):
            self._headed.add(term)
        self._parent.update(dict.fromkeys(term.children, term))

    def _is_furniture(self, term: Term) -> bool:
        """Return whether a term is boilerplate, based on its label.

        The label is ignored for an element that contains the headline and most of the text, and
        for a layout container that holds nearly all of the site's content.
        """
        if not names_furniture(term.label):
            return False
        if term in self._headed:
            has_most_weight = 2 * self._weight[term] > self._weight[self._root]
            if has_most_weight or 2 * term.characters > self._root.characters:
                return False
        has_nearly_all_text = self._own_weight[term] > 4 * self._own_weight[self._root]
        is_dynamic = term.matches >= _MIN_STATIC_MATCHES and term.digest is None
        return not (has_nearly_all_text and is_dynamic and is_layout_label(term.label))

    def _parts(self, term: Term) -> Iterator[Term]:
        """Yield the prose groups and non-boilerplate elements directly inside an element."""
        for child in term.children:
            if child.label in GROUP_LABELS and child.label != PROSE:
                yield from self._parts(child)
            elif not self._is_furniture(child):
                yield child

    def _is_listed(self, term: Term) -> bool:
        return term.repeated or self._parent[term].label in GROUP_LABELS

    def _candidates(self) -> Iterator[tuple[Term, float]]:
        """Return the page's non-boilerplate elements, each scored by its mean amount of prose.

        Elements are in post-order, so ties go to the inner or earlier one.
        """
        candidates, stack = [], [(self._root, 1.0)]
        while stack:
            term, bonus = stack.pop()
            if term.tag in ("article", "main") and not self._is_listed(term):
                bonus = _MARKED_BONUS
            text_weight = 0.0
            for part in self._parts(term):
                if part.label == PROSE:
                    text_weight += sum(
                        self._weight[child] for child in self._parts(part)
                    )
                    continue
                if self._is_listed(part):
                    text_weight += _LIST_ITEM_WEIGHT * self._weight[part]
                if part in self._in_page:
                    stack.append((part, bonus))
            if self._follows_headline(term):
                bonus *= _HEADLINE_BONUS
            candidates.append((term, bonus * text_weight / term.matches))
        return reversed(candidates)

    def _follows_headline(self, term: Term) -> bool:
        """Return whether the element contains the headline or closely follows one that does."""
        if term is self._root or term in self._headed:
            return term in self._headed
        siblings = self._parent[term].children
        preceding = [
            sibling
            for sibling in siblings[: siblings.index(term)][-2:]
            if sibling in self._headed
        ]
        return any(
            4 * self._weight[sibling] < self._weight[term] for sibling in preceding
        )

    def _container(self, term: Term) -> Term:
        parent = self._parent.get(term, term)
        return self._container(parent) if parent.label in GROUP_LABELS else parent

    def _widen(self, candidate: Term) -> Term:
        """Expand a candidate to its enclosing ``<article>``, or else to the list it belongs to."""
        term = candidate
        while term.label != ROOT:
            if term.tag == "article":
                return term
            term = self._container(term)
        while (
            candidate.label != ROOT
            and candidate not in self._headed
            and self._is_section(candidate)
        ):
            candidate = self._container(candidate)
        return candidate

    def _is_section(self, term: Term) -> bool:
        same_label_count = sum(
            sibling.label == term.label for sibling in self._parent[term].children
        )
        return self._is_listed(term) or (
            same_label_count > 1 and term.label not in ("div", "td")
        )

    def _companions(self, region: Term) -> Iterator[Term]:
        """Yield the title and lead of an article whose body is in a separate container."""
        container = self._container(region)
        if container is self._root or region in self._headed or region.tag == "article":
            return
        for part in self._parts(container):
            if (
                part is region
                or _is_static_text(part)
                or 10 * part.linked > part.characters
            ):
                continue
            if part.label == PROSE:
                in_article = not all(map(_is_static_text, _get_headings(part)))
            else:
                is_prose = all(map(_has_paragraphs, part.children))
                in_article = (
                    is_prose
                    and container in self._headed
                    and not self._has_fixed_caption(part)
                )
            if in_article:
                yield part

    def _content(self, term: Term, region: Term) -> Iterator[Node]:
        queue = [term]
        for element in queue:
            yield from element.blocks
            parts = (part for part in self._parts(element) if part in self._in_page)
            queue += [part for part in parts if not self._is_clutter(part, region)]

    def _is_clutter(self, term: Term, region: Term) -> bool:
        """Return whether a term is template text, a link-heavy container or inserted content."""
        if self._has_many_articles and _is_static_text(term):
            return (
                2 * term.matches >= region.matches
                and 2 * term.characters < region.characters
            )
        if term.tag not in ("div", "section", "ul", "ol") or term in self._headed:
            return False
        return 2 * term.linked > term.characters or self._is_insert(term)

    def _is_insert(self, term: Term) -> bool:
        """Return whether a term is inserted content, such as comments or ads.

        An insert follows the article's paragraphs and is structured differently: it has a list of
        records, a static caption, or only bare text. If the preceding body has its own container,
        that could be just the lead, so the list must also be captioned or empty on some pages.
        """
        parts = list(self._parts(term))
        container = self._container(term)
        has_records = any(
            self._is_section(element)
            for element in parts
            if element.tag in ("div", "article")
        )
        has_caption = self._has_fixed_caption(term)
        if term.tag in ("ul", "ol") or not (
            has_records or has_caption or self._is_bare(term)
        ):
            return False
        paragraph_labels = self._paragraph_labels(container)
        if term.label in paragraph_labels:
            return False
        preceding = list(
            takewhile(lambda part: part is not term, self._parts(container))
        )
        if has_records and (
            has_caption or (parts == term.children[:1] and parts[0].optional)
        ):
            preceding += [
                part
                for element in preceding
                if element.label != PROSE
                for part in self._parts(element)
            ]
        paragraphs = (
            part
            for part in preceding
            if _has_paragraphs(part) or part.label in paragraph_labels
        )
        return self._weight[term] < 4 * sum(map(self._weight.get, paragraphs))

    def _is_bare(self, element: Term) -> bool:
        return element.label != element.tag and all(
            map(_is_bare_text, self._parts(element))
        )

    def _paragraph_labels(self, container: Term) -> set[str]:
        """Return the labels of bare-text elements holding over a third of a container's prose."""
        weights = Counter()
        for part in self._parts(container):
            if part.label == PROSE or self._is_bare(part):
                weights[part.label] += self._weight[part]
        threshold = weights.total() / 3
        return {label for label, weight in weights.items() if weight > threshold} - {
            PROSE
        }

    def _has_fixed_caption(self, term: Term) -> bool:
        captions = (
            heading for part in term.children[:1] for heading in _get_headings(part)
        )
        return self._has_many_articles and any(map(_is_static_text, captions))

    def _headline(self, region: Term, first_block_index: int) -> list[Node]:
        """Return the nearest ``<h1>`` before the text, or else the heading in the article's header."""
        container = region if region in self._headed else self._container(region)
        headings = [
            term
            for term in flatten_terms(container)
            if term.tag == "h1" and term in self._headed
        ]
        if container is self._root:
            headings = [
                h1 for h1 in headings if not names_furniture(self._container(h1).label)
            ]
        headers = (
            child for child in region.children if "header" in child.label.split()
        )
        titles = (
            term
            for header in headers
            for term in flatten_terms(header)
            if term.tag in HEADING_TAGS
        )
        if not headings and region is not self._root:
            headings = [title for title in titles if not _is_static_text(title)][:1]
        heading_blocks = [
            block
            for heading in headings
            for term in flatten_terms(heading)
            for block in term.blocks
            if block.place < first_block_index
        ]
        return sorted(heading_blocks, key=lambda block: block.place)[-1:]


def _longest_text_varies(terms: list[Term]) -> bool:
    """Return whether the longest prose varies, summing variable prose by parent label."""
    lengths = Counter()
    for parent in terms:
        for child in parent.children:
            if child.label == PROSE:
                lengths[parent.label, child.digest] += child.characters - child.linked
    _, digest = max(lengths, key=lengths.get, default=(ROOT, None))
    return digest is None


def _is_static_text(term: Term) -> bool:
    return term.digest is not None and term.matches >= _MIN_STATIC_MATCHES


def _get_headings(term: Term) -> list[Term]:
    return [child for child in term.children if child.tag in HEADING_TAGS]


def _is_bare_text(term: Term) -> bool:
    return term.label == PROSE and all(child.label == TEXT for child in term.children)


def _has_paragraphs(term: Term) -> bool:
    return term.label == PROSE and any(child.tag == "p" for child in term.children)
