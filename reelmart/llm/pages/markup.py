"""Classify HTML elements by tag name and attribute keywords."""

import re

# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never treated as body text.
INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template textarea
    title video""".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())

# Block-level tags, grouped by the node kind used as a model feature.
BLOCK_TAGS_BY_KIND = {
    "page": "",
    "run": "",
    "article": "article",
    "main": "main",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre",
    "list": "dl menu ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "caption td th",
    "figure": "details figcaption figure summary",
    "landmark": "address aside dialog footer header nav search",
    "box": "center div fieldset form hgroup legend section",
}
KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(BLOCK_TAGS_BY_KIND)}
KIND_ID_BY_TAG = {
    tag: KIND_IDS[kind]
    for kind, tags in BLOCK_TAGS_BY_KIND.items()
    for tag in tags.split()
}

# Keywords in tag names, classes, ids and roles, grouped by the page region they suggest. The model learns their weight.
WORDS_BY_CUE = {
    "content": "article blog body content entry main post prose story text",
    "header": "brand branding header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navigation pager pagination skip tabs toc toolbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adslot adunit advert banner promo promotion sponsor",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": "comment comments discussion feedback replies reply respond responses",
    "related": "more popular recommendations recommended related share sharing social tags teaser trending",
}
CUE_BITS = {cue: 1 << bit_index for bit_index, cue in enumerate(WORDS_BY_CUE)}
_CUE_BIT_BY_WORD = {
    word: CUE_BITS[cue] for cue, words in WORDS_BY_CUE.items() for word in words.split()
}
# Keywords that also match as the prefix or suffix of a compound word, such as "topnav" or "cookiebar".
_BOILERPLATE_STEMS = (
    "advert|banner|comment(?!ary)|cookie|footer|menu|nav|sidebar|sponsor|widget"
)
_COMPOUND_WORD_PATTERN = re.compile(
    f"^(?:{_BOILERPLATE_STEMS})|(?:{_BOILERPLATE_STEMS})$"
)

_NAMING_ATTRIBUTES = frozenset("aria-label class id itemprop role".split())
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

Attributes = list[tuple[str, str | None]]


def get_cue_mask(tag: str, attributes: Attributes) -> int:
    """Return the bitmask of cues found in an element's tag name and naming attributes."""
    cue_mask = _CUE_BIT_BY_WORD.get(tag, 0)
    if attributes or "-" in tag:
        attribute_text = " ".join(
            value for name, value in attributes if value and name in _NAMING_ATTRIBUTES
        )
        for word in map(str.lower, _WORD_PATTERN.findall(f"{tag} {attribute_text}")):
            stem_match = _COMPOUND_WORD_PATTERN.search(word)
            cue_mask |= _CUE_BIT_BY_WORD.get(stem_match[0] if stem_match else word, 0)
    return cue_mask


def is_hidden(tag: str, attributes: Attributes) -> bool:
    """Return whether the element is hidden or its content is not rendered as body text."""
    return tag in INVISIBLE_TAGS or any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attributes
    )
