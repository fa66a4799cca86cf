"""Classify HTML elements by their tag, class, id and role."""

import re
from functools import lru_cache

HIDDEN = "hidden"

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = (
    """ad ads advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog discussion
    footer header hidden masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply responses share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)

# A boilerplate word may have a position prefix or a container suffix, as in "topnavbox".
_BOILERPLATE_WORD_PATTERN = re.compile(
    f"(?:bottom|main|page|side|site|sub|top|user)?(?:{'|'.join(_BOILERPLATE_WORDS)})"
    "(?:area|bar|block|box|links|list|slot|unit|wrap|wrapper)?"
)

# Words for layout containers, which may wrap a whole page regardless of their other names.
_LAYOUT_WORDS = frozenset(
    "article container content form layout main page wrap wrapper".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![a-zA-Z0-9])[a-zA-Z]*+[0-9]++[a-zA-Z][a-zA-Z0-9]*+"
)
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[_-][\w-]*+"
)


@lru_cache(maxsize=4_096)
def element_label(tag: str, attributes: str) -> str:
    """Return the tag and the words of the element's class, id, role and itemprop, space-separated.

    Digits, generated names and modifier classes such as ``has-comments`` are dropped, since they
    tend to vary between pages and do not identify the element.
    """
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = _GENERATED_NAME_PATTERN.sub("", _MODIFIER_CLASS_PATTERN.sub("", names))
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            f"{tag} {names}" if "-" in tag else names
        )
    ]
    if HIDDEN in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        words.append(HIDDEN)
    return " ".join([tag, *words])


@lru_cache(maxsize=4_096)
def names_furniture(label: str) -> bool:
    """Return whether a label indicates boilerplate, such as a menu, ad or comment."""
    tag, *words = label.split()
    return tag in _BOILERPLATE_TAGS or any(
        map(_BOILERPLATE_WORD_PATTERN.fullmatch, words)
    )


def is_layout_label(label: str) -> bool:
    """Return whether a label indicates a layout container that may wrap the article."""
    return not _LAYOUT_WORDS.isdisjoint(label.split())
