"""Extract text from HTML that is not well-formed, which Spark's XML functions reject."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)
from pyspark.sql.types import ArrayType, StringType

from pubworks.functions.text import trim

_ATTRIBUTE_PART = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=\s]++|[=\s])"""
_TAG = rf"<[A-Za-z/!?]{_ATTRIBUTE_PART}*+>"
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"


def extract_elements(page: Column, tag: str, css_class: str) -> Column:
    """Extract the inner HTML of each `tag` whose class is exactly `css_class`, in document order.

    An unclosed element ends at the next tag of the same name or at the end of the page.
    """
    tag_pattern = f"(?i:{re.escape(tag)})"
    class_pattern = re.escape(css_class)
    class_attribute = rf"""\s(?i:class)\s*=\s*(?:"{class_pattern}"|'{class_pattern}')"""
    other_attributes = rf"(?:(?!{class_attribute}){_ATTRIBUTE_PART})*+"
    opening_tag = (
        rf"<{tag_pattern}(?=\s){other_attributes}{class_attribute}{_ATTRIBUTE_PART}*+>"
    )
    pattern = rf"(?s){opening_tag}(.*?)(?=</?{tag_pattern}[\s>]|\z)"
    return regexp_extract_all(
        regexp_replace(page, _NON_CONTENT_PATTERN, "<!>"), lit(pattern), 1
    )


def element_text(inner_html: Column) -> Column:
    """Unescape and trim each text node, then concatenate them without a separator."""

    @pandas_udf(ArrayType(StringType()))
    def unescape(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda texts: [html.unescape(text) for text in texts], na_action="ignore"
        )

    return array_join(transform(unescape(split(inner_html, _TAG)), trim), "")
