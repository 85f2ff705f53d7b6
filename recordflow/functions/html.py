"""Extract script element content from HTML."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all

# Possessive quantifiers and atomic groups prevent backtracking, even on long or malformed pages.
# Character runs use `(?>x+)`, which Java matches several times faster than `x++`.
_NON_TAG_TEXT = r"(?>[^<]+)"
_SCRIPT_OPEN_TAG = r"<(?i:script)(?=[\s/>])"
_SCRIPT_CLOSE_TAG = r"</(?i:script)(?=[\s/>])(?>[^>]*)>"
_ATTRIBUTE_PIECE = r"""(?:=\s*+"(?>[^"]*)"|=\s*+'(?>[^']*)'|[^>])"""
_SCRIPT_TEXT = rf"(?:{_NON_TAG_TEXT}|(?!{_SCRIPT_CLOSE_TAG})<)*+"
_COMMENT = r"<!(?=--)(?:(?>[^-]+)|-(?!->))*+-->"


def extract_script_text(html: Column, element_id: str) -> Column:
    """Return the text of the first closed script element with the given id, or null if absent.

    Matches inside comments, other scripts or other attributes are ignored.
    """
    escaped_id = re.escape(element_id)
    id_attribute = rf"""(?<=[\s/"'])(?i:id)\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    has_id = rf"(?:(?!{id_attribute}){_ATTRIBUTE_PIECE})*+{id_attribute}"
    other_script = rf"{_SCRIPT_OPEN_TAG}(?!{has_id}){_ATTRIBUTE_PIECE}*+>{_SCRIPT_TEXT}{_SCRIPT_CLOSE_TAG}"
    other_tag = rf"(?!{_SCRIPT_OPEN_TAG}|<!--)<"
    skipped_prefix = rf"(?:{_NON_TAG_TEXT}|{other_tag}|{_COMMENT}|{other_script})*+"
    target_script = rf"{_SCRIPT_OPEN_TAG}(?={has_id}){_ATTRIBUTE_PIECE}*+>({_SCRIPT_TEXT}){_SCRIPT_CLOSE_TAG}"
    return get(
        regexp_extract_all(html, lit(rf"\A{skipped_prefix}{target_script}"), 1), 0
    )
