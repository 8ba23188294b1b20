"""Extract and rewrite links in HTML: the `href` of anchors and the `src` of images.

A single regex scans from one link to the next, following the HTML standard's rules for tags,
attributes and comments. Each match is anchored to the end of the previous one, and possessive
quantifiers prevent backtracking, so runtime is linear in the input length even for malformed markup.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from course_audit.functions.entities import decode_entities

_WHITESPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
# An unclosed quote consumes the rest of the input, leaving its tag unterminated.
_VALUE = rf"""(?:[{_WHITESPACE}]*=[{_WHITESPACE}]*(?:"[^"]*"?|'[^']*'?|[^{_WHITESPACE}>]*))?+"""
_ATTRIBUTE_SEPARATOR = rf"[{_WHITESPACE}/]+"
_ATTRIBUTE = rf"[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*{_VALUE}"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}|{_ATTRIBUTE})*+"

# Matches what follows a `<` that does not open a link: a simple end tag (the most common case), a comment,
# a script or style element, any other tag, a declaration, or the empty string for a literal `<` in text.
_OTHER_MARKUP = "|".join(
    [
        r"/[a-z]+>",
        r"!--(?:-?>|.*?(?:--!?>|\z))",
        *(
            rf"{tag}{_NAME_END}{_ATTRIBUTES}.*?(?=</{tag}{_NAME_END}|\z)"
            for tag in ("script", "style")
        ),
        rf"/?[a-z][^{_WHITESPACE}/>]*{_ATTRIBUTES}",
        r"[!?/][^>]*",
        "",
    ]
)
_SKIP_TO_LINK = rf"(?>[^<]*(?:<(?!(?:a|img){_NAME_END})(?:{_OTHER_MARKUP})[^<]*)*+)"

# Empty capture groups 1 and 2 record which tag matched, so backreferences can select its link attribute.
# Group 3 captures from the last occurrence of that attribute to the end of the tag.
_LINK_ATTRIBUTE_NAME = rf"(?:\1href|\2src)(?=[{_WHITESPACE}/>=])"
_ATTRIBUTES_FROM_LINK = rf"{_LINK_ATTRIBUTE_NAME}{_VALUE}(?:{_ATTRIBUTE_SEPARATOR}|(?!{_LINK_ATTRIBUTE_NAME}){_ATTRIBUTE})*+"
_NEXT_LINK = rf"(?is)\G{_SKIP_TO_LINK}<(?:a()|img())(?:{_ATTRIBUTE_SEPARATOR}|({_ATTRIBUTES_FROM_LINK})|{_ATTRIBUTE})*+>"

# Splits group 3 into the attribute name through the opening quote, the value, and the rest of the tag.
_VALUE_PARTS = rf"""(?s)\A(\w+[{_WHITESPACE}]*=[{_WHITESPACE}]*["']?)((?<=")[^"]*|(?<=')[^']*|[^{_WHITESPACE}]*)(.*)"""


def links_in(html: Column) -> Column:
    """Extract an array of links for `get_link_tag` and `url_of`: anchors in document order, then images."""
    anchors_first = F.transform(
        F.array(_extract_link_attributes(html)),
        lambda attributes: F.concat(
            F.filter(attributes, _is_href), F.filter(attributes, _is_src)
        ),
    )
    return F.get(anchors_first, 0)


def get_link_tag(link: Column) -> Column:
    return F.when(_is_href(link), "a").otherwise("img")


def url_of(link: Column) -> Column:
    """Extract the link's unquoted URL and decode its character references. Empty if the link has no value."""
    value = F.regexp_extract(link, _VALUE_PARTS, 2)
    return F.when(link.contains("&"), decode_entities(value)).otherwise(value)


def urls_by_tag(html: Column) -> Column:
    """Extract the URL of each anchor and image in document order. Tags without a URL yield an empty string."""
    return F.transform(_extract_link_attributes(html), url_of)


def replace_urls(html: Column, new_urls: Column) -> Column:
    """Replace the URLs of selected links, leaving the rest of the HTML unchanged.

    `new_urls` maps indexes in `urls_by_tag` to replacement URLs, which must not require quoting.
    """
    segments = F.zip_with(
        F.regexp_extract_all(html, F.lit(_NEXT_LINK), 0),
        _extract_link_attributes(html),
        lambda text, attribute: F.struct(
            text.alias("text"), attribute.alias("attribute")
        ),
    )
    segments_by_index = F.map_from_entries(
        F.transform(segments, lambda segment, index: F.struct(index, segment))
    )
    rewritten = F.map_zip_with(
        segments_by_index,
        new_urls,
        lambda _, segment, url: F.coalesce(
            _replace_link_url(segment, url), segment["text"]
        ),
    )
    after_last_link = F.regexp_replace(html, _NEXT_LINK, "")
    return F.concat(
        F.array_join(F.sort_array(F.map_entries(rewritten))["value"], ""),
        after_last_link,
    )


def _extract_link_attributes(html: Column) -> Column:
    return F.regexp_extract_all(html, F.lit(_NEXT_LINK), 3)


def _is_href(attribute: Column) -> Column:
    return F.substring(attribute, 1, 1).isin("h", "H")


def _is_src(attribute: Column) -> Column:
    return F.substring(attribute, 1, 1).isin("s", "S")


def _replace_link_url(segment: Column, url: Column) -> Column:
    """Replace the URL in the link tag that ends the segment. Return null if `url` is null."""
    text = segment["text"]
    attribute = segment["attribute"]
    before_attribute = F.left(text, F.length(text) - F.length(attribute) - len(">"))
    value_prefix, value_suffix = (
        F.regexp_extract(attribute, _VALUE_PARTS, group) for group in (1, 3)
    )
    return F.when(
        url.isNotNull(),
        F.concat(before_attribute, value_prefix, url, value_suffix, F.lit(">")),
    )
