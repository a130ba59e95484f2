"""Column expressions over the nested product fields.

``categories`` is an array of category paths, ``salesRank`` a map from sales
category to rank and ``related`` a map from relation name to a list of product
keys.  All functions are null-safe and never index past the end of an array,
so they are valid with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the category label keeps: ASCII letters and digits, ASCII
# whitespace, and the punctuation : & , - # ;
LABEL_DROP_PATTERN = "[^A-Za-z0-9 \\t\\n\\x0B\\f\\r:&,#;-]"

# Top-level names that lose their text after a comma when labels are cut at the
# first comma, and the full names they are restored to (truncated -> full).
LABEL_REPAIRS: dict[str, str] = {
    "Patio": "Patio, Lawn & Garden",
    "Clothing": "Clothing, Shoes & Jewelry",
    "Childrens Music": "Children's Music",
    "Arts": "Arts, Crafts & Sewing",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_category_element(categories: str | Column = "categories") -> Column:
    """First element of the first category path, NULL when absent."""
    return F.get(F.get(_col(categories), 0), 0)


def top_category(categories: str | Column = "categories") -> Column:
    """Exact top-level category: NULL when missing or the empty string. Not trimmed."""
    return F.nullif(first_category_element(categories), F.lit(""))


def category_label(
    categories: str | Column = "categories", repairs: dict[str, str] | None = None
) -> Column:
    """Cleaned top-level label used for category counts.

    Missing becomes ''. Characters outside the kept set are removed, the text is
    cut at the first comma, and known truncated names are restored.
    """
    repairs = LABEL_REPAIRS if repairs is None else repairs
    raw = F.coalesce(first_category_element(categories), F.lit(""))
    cut = F.substring_index(F.regexp_replace(raw, LABEL_DROP_PATTERN, ""), ",", 1)
    if not repairs:
        return cut
    label = None
    for short, full in repairs.items():
        label = (F.when(cut == F.lit(short), F.lit(full)) if label is None
                 else label.when(cut == F.lit(short), F.lit(full)))
    return label.otherwise(cut)


def best_sales_entry(sales_rank: str | Column = "salesRank") -> Column:
    """Struct(rank, category) of the lowest non-NULL rank, ties to the smaller name.

    NULL when the map is NULL, empty or holds only NULL ranks.
    """
    entries = F.filter(F.map_entries(_col(sales_rank)), lambda e: e["value"].isNotNull())
    ranked = F.transform(
        entries, lambda e: F.struct(e["value"].alias("rank"), e["key"].alias("category"))
    )
    return F.array_min(ranked)


def relation_list(related: str | Column, relation: str) -> Column:
    """The list stored under exactly ``relation``; NULL when the map or key is missing."""
    return F.try_element_at(_col(related), F.lit(relation))


def related_ids(related: str | Column = "related") -> Column:
    """All non-NULL keys of every relation, sorted in binary order, repeats kept."""
    lists = F.transform(
        F.map_values(_col(related)), lambda a: F.coalesce(a, F.array().cast("array<string>"))
    )
    return F.array_sort(F.filter(F.flatten(lists), lambda x: x.isNotNull()))


def title_tokens(title: str | Column = "title") -> Column:
    """Lower-cased title split at every single space; empty tokens are kept."""
    return F.split(F.lower(_col(title)), " ", -1)
