"""Text expressions. Lengths and positions are in code points, and whitespace means Unicode whitespace."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including non-breaking spaces and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same characters, for use in a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# HTML tag pattern for email bodies, and the entities to decode, in replacement order.
HTML_TAG = "<[^>]+>"
HTML_ENTITIES = {"&#39;": "'", "&lt;": "<", "&gt;": ">", "&amp;": "&", "&nbsp;": " "}


def template_fields(template: str) -> set[str]:
    """Return the names of a template's `{name}` placeholders."""
    return {name for _, name, _, _ in Formatter().parse(template) if name}


def render(template: str, **values: Column) -> Column:
    """Fill a template's `{name}` placeholders from `values`, falling back to columns of the same name.

    The result is null if any substituted value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(values.get(name, name))
    return F.concat(*parts)


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def is_null_or_empty(text: Column | str) -> Column:
    """Check whether the text is null or empty. Whitespace-only text is not empty."""
    return fill_null(text, "") == ""


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. By default, Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single ASCII space and trim the result."""
    # Skip single ASCII spaces, since those no-op replacements would dominate the runtime.
    return F.trim(
        F.regexp_replace(text, f"[{SPACE_CLASS}](?:[{SPACE_CLASS}]++|(?<! ))", " ")
    )


def sanitize(text: Column | str, strict: bool = False) -> Column:
    """Sanitize text for a prompt or tool call: replace double quotes and braces, and remove angle brackets.

    Strict mode also removes backslashes. Null input returns ''.
    """
    chars_to_remove = "<>\\" if strict else "<>"
    return squeeze(F.translate(fill_null(text, ""), '"{}' + chars_to_remove, "'()"))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def text_preview(text: Column | str, length: int = 100) -> Column:
    """Return the first `length` characters followed by an ellipsis, for catalog listings."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring word boundaries."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases), F.lit(False))


def lower_trim(text: Column | str) -> Column:
    """Normalize CRM text for comparison by trimming ASCII spaces and lowercasing."""
    return F.lower(F.trim(text))


def reads_true(flag: Column | str) -> Column:
    """Check whether a normalized CRM flag equals 'true'. Anything else, such as 'yes', '1' or null, is false."""
    return lower_trim(flag).eqNullSafe("true")


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def html_to_text(html: Column | str, decode_entities: bool = True) -> Column:
    """Replace HTML tags with spaces, decode common entities and strip the result. Null input returns ''."""
    # Anchor each match to the end of the previous one. Rescanning from every unclosed '<' would be quadratic.
    text = F.regexp_replace(
        fill_null(html, ""), rf"\G((?:[^<]++|<>)*+){HTML_TAG}", "$1 "
    )
    if decode_entities:
        for entity, character in HTML_ENTITIES.items():
            text = F.replace(text, F.lit(entity), F.lit(character))
    return strip(text)


def windows(text: Column, size: int, overlap: int) -> Column:
    """Split text into sliding windows of up to `size` code points, with a stride of `size - overlap`.

    A lookahead regex extracts all windows in one pass. Calling `substring` per window would rescan the
    UTF-8 bytes from the start every time, which is quadratic in the length of the text.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"overlap must be from 0 to below the size, got overlap {overlap} and size {size}"
        )
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{size}}}+)).{{1,{size - overlap}}}+"), 1
    )
