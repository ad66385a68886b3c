"""Column expressions that extract language identification features from raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unclosed element extends to the end of the input, as in a browser. This also keeps matching linear-time.
_BOILERPLATE = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
_MARKUP = r"<[^<>]*+>|&#?\w++;"
_LANG_ATTRIBUTE = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


def visible_text(html: Column) -> Column:
    """Strip markup, comments, scripts, styles, navigation and footers from an HTML page."""
    return F.regexp_replace(html, f"{_BOILERPLATE}|{_MARKUP}", " ")


def declared_language(html: Column) -> Column:
    """Return the ``lang`` attribute of the root element, or an empty string if absent."""
    return F.regexp_extract(html, _LANG_ATTRIBUTE, 1)


def extract_host(url: Column) -> Column:
    """Return the hostname of a URL, or an empty string if absent."""
    return F.regexp_extract(url, _HOST, 1)
