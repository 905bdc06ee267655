"""Text extraction from HTML that may be truncated or malformed.

The patterns never backtrack beyond a tag name, so run time is linear in the page length. Unclosed markup extends
to the end of the page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.unicode import collapse_whitespace

# Elements whose content is excluded from the text, and inline tags that may appear inside a word.
HIDDEN_ELEMENTS = ("script", "style", "nav", "title")
INLINE_TAGS = ("a", "b", "i", "em", "strong", "span")
NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\N{NO-BREAK SPACE}",
}

_TAG_NAME_END = r"(?=[\s/>]|\z)"
_REST_OF_TAG = r"[^>]*+>?"
_HIDDEN = (
    r"<(?:!--.*?(?:-->|\z)"
    rf"|(?<name>{'|'.join(HIDDEN_ELEMENTS)}){_TAG_NAME_END}.*?(?:</\k<name>{_TAG_NAME_END}{_REST_OF_TAG}|\z))"
)
_TITLE_START = f"<title{_TAG_NAME_END}"
_FIRST_TITLE = (
    rf"\A(?:(?!{_TITLE_START})(?:[^<]++|{_HIDDEN}|<))*+"
    rf"({_TITLE_START}.*?)(?:</title{_TAG_NAME_END}|\z)"
)
_TAG = rf"<(?:/?({'|'.join(INLINE_TAGS)}){_TAG_NAME_END}|[a-z/!]){_REST_OF_TAG}"


def body_text(html: Column | str) -> Column:
    """Extract the page text, stripping comments, hidden elements and tags."""
    visible = F.regexp_replace(html, f"(?is){_HIDDEN}", " ")
    # Match all tags in one pass, or a tag inside another tag's attribute would match too. Tags to replace with a
    # space are marked "<!>" and tags to remove are marked "<!name>". No other "<!" remains after this pass.
    marked = F.regexp_replace(visible, f"(?i){_TAG}", "<!$1>")
    stripped = F.regexp_replace(
        F.replace(marked, F.lit("<!>"), F.lit(" ")), r"<!\w+>", ""
    )
    return collapse_whitespace(decode_entities(stripped))


def title(html: Column | str) -> Column:
    """Extract the text of the first title element outside comments and hidden elements, or null if there is none."""
    element = F.get(F.regexp_extract_all(html, F.lit(f"(?is){_FIRST_TITLE}"), 2), 0)
    return collapse_whitespace(
        decode_entities(F.regexp_replace(element, rf"\A<{_REST_OF_TAG}", ""))
    )


def decode_entities(text: Column) -> Column:
    """Decode common named entities and all numeric entities in a single pass: ``&amp;lt;`` becomes ``&lt;``."""
    entity_map = F.map_from_arrays(
        F.lit(list(NAMED_ENTITIES)), F.lit(list(NAMED_ENTITIES.values()))
    )

    def decode(token: Column) -> Column:
        character = F.when(token.startswith("&#"), _decode_numeric_entity(token))
        return F.coalesce(F.try_element_at(entity_map, token), character, token)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(r"[^&]++|&#?\w++;|&"), 0), decode),
        "",
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity such as ``&#7873;`` or ``&#x1EC1;``. Return null if it is not a Unicode scalar value."""
    decimal = F.regexp_extract(entity, r"\A&#0*([0-9]{1,7});", 1)
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"\A&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
    )
    code_point = F.coalesce(hexadecimal, decimal).try_cast("int")
    # Prepend a byte order mark so that U+FEFF itself is not consumed as one.
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )
    return F.when(
        (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF), character
    )
