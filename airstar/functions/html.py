"""Anchor extraction from directory index pages, without an HTML parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# href attribute value of an <a ...> tag, double-quoted.  An anchor cut off
# mid-value by a truncated transfer has no closing quote and is not matched.
HREF_PATTERN = r'<[aA]\s[^>]*?href="([^"]*)"'

# A link to a day folder: yyyy-MM-dd/ at the start of the href.
FOLDER_LINK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}/"
YEAR_LINK_PATTERN = r"^[0-9]{4}/$"


def hrefs(html: Column) -> Column:
    """All anchor href values of a page, in page order."""
    return F.regexp_extract_all(html, F.lit(HREF_PATTERN), 1)


def link_kind(href: Column) -> Column:
    """'folder', 'year', 'file' (contains '.csv') or 'other'."""
    return (F.when(href.rlike(FOLDER_LINK_PATTERN), F.lit("folder"))
            .when(href.rlike(YEAR_LINK_PATTERN), F.lit("year"))
            .when(href.contains(".csv"), F.lit("file"))
            .otherwise(F.lit("other")))
