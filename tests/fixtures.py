"""Small hand-built tables with the awkward cases the jobs must handle."""

from __future__ import annotations

from catalog_insights.sources.tables import PRODUCT_COLUMNS, REVIEW_COLUMNS

PRODUCT_SCHEMA = (
    "asin string, title string, price double, categories array<array<string>>, "
    "salesRank map<string,int>, related map<string,array<string>>, brand string, description string"
)
REVIEW_SCHEMA = (
    "reviewerID string, asin string, reviewerName string, helpful string, reviewText string, "
    "overall double, summary string, unixReviewTime double, reviewTime string"
)

# Made-up catalogue for the tests.  Six products: a doubled space, NULL/''/'unknown' titles, missing prices, every
# empty form of categories and salesRank, and related lists with repeats,
# unknown keys ('Z') and empty lists.
EDGE_PRODUCTS = [
    ("A", "Red  Mug", 10.0, [["Books", "Fiction"]], {"Books": 10},
     {"also_viewed": ["B", "B", "C", "D", "Z"], "also_bought": ["E"]}, None, None),
    ("B", None, 20.0, [["Patio, Lawn & Garden"]], {"Toys": 5, "Books": 30}, {"also_viewed": ["A"]}, None, None),
    ("C", "", None, [["Children's Music"]], {}, {"also_viewed": []}, None, None),
    ("D", "unknown", 0.0, [[""]], None, {"also_viewed": ["Z"]}, None, None),
    ("E", "Blue Mug", 50.0, [], {"Toys": 15}, {"also_bought": ["A"]}, None, None),
    ("F", "Green Mug", None, None, None, None, None, None),
]


# Made-up reviews for the tests; "Z" names no product.
def _review(reviewer, asin, overall, helpful, review_time):
    return (reviewer, asin, None, helpful, None, overall, None, None, review_time)


EDGE_REVIEWS = [
    _review("u1", "A", 5.0, "[2, 3]", "01 5, 2009"),
    _review("u1", "A", 3.0, "[0, 0]", "02 6, 2011"),
    _review("u1", "B", 4.0, "[1, 4]", "03 7, 2010"),
    _review("u2", "B", 2.0, "[0, 1]", "04 8, 2013"),
    _review("u2", "C", None, "[0, 0]", "05 9, 2012"),
    _review("u3", "Z", 1.0, "[10, 12]", "06 10, 2014"),
    _review(None, "E", 1.0, "[0, 0]", "07 11, 2014"),
]


def products_df(spark, rows=EDGE_PRODUCTS):
    return spark.createDataFrame(rows, PRODUCT_SCHEMA).select(*PRODUCT_COLUMNS)


def reviews_df(spark, rows=EDGE_REVIEWS):
    return spark.createDataFrame(rows, REVIEW_SCHEMA).select(*REVIEW_COLUMNS)
