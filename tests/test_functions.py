"""Column functions on hand-built values, including malformed and empty ones."""

import math

import pytest
from pyspark.sql import functions as F

from catalog_insights.functions import products as P
from catalog_insights.functions import reviews as R


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_vote_pairs(spark):
    texts = ["[2, 3]", "[2,3]", "[ 2 , 3 ]", "[0, 0]", "[x, 3]", "[]", "[4]", "n/a", None, "[2, 3] ", "[-1, 2]",
             "[99999999999999999999, 1]"]
    rows = [(t,) for t in texts]
    helpful = values(spark, rows, "helpful string", R.helpful_votes("helpful"))
    total = values(spark, rows, "helpful string", R.total_votes("helpful"))
    assert helpful == [2, 2, 2, 0, None, None, None, None, None, None, None, None]
    assert total == [3, 3, 3, 0, None, None, None, None, None, None, None, None]


def test_review_year(spark):
    texts = ["06 14, 2000", "unknown date", None, "2014", "14", "", "12 1, 20x4"]
    got = values(spark, [(t,) for t in texts], "reviewTime string", R.review_year("reviewTime"))
    assert got == [2000, None, None, 2014, None, None, None]


def test_present_rating_and_dates(spark):
    rows = [(4.0, 86400.0 * 365), (float("nan"), float("nan")), (None, None), (1.0, 1405987200.0)]
    schema = "overall double, unixReviewTime double"
    assert values(spark, rows, schema, R.present_rating("overall")) == [4.0, None, None, 1.0]
    dates = values(spark, rows, schema, R.review_date("unixReviewTime"))
    assert [d.isoformat() if d else None for d in dates] == ["1971-01-01", None, None, "2014-07-22"]


def test_top_category_and_label(spark):
    cats = [
        [["Books", "Fiction"]], None, [], [[]], [[""]], [[None]], [["Garden Décor"]],
        [["Collectibles, Fine Art & More"]], [["Patio, Lawn & Garden"]], [["Children's Music"]],
        [["Tools, Parts & More"]], [[" Spaced  Name "]],
    ]
    rows = [(c,) for c in cats]
    schema = "categories array<array<string>>"
    top = values(spark, rows, schema, P.top_category("categories"))
    label = values(spark, rows, schema, P.category_label("categories"))
    assert top == ["Books", None, None, None, None, None, "Garden Décor", "Collectibles, Fine Art & More",
                   "Patio, Lawn & Garden", "Children's Music", "Tools, Parts & More", " Spaced  Name "]
    assert label == ["Books", "", "", "", "", "", "Garden Dcor", "Collectibles", "Patio, Lawn & Garden",
                     "Children's Music", "Tools", " Spaced  Name "]


def test_best_sales_entry(spark):
    maps = [{"Books": 10}, {"Toys": 5, "Books": 30}, {"B": 7, "A": 7}, {"A": None, "B": 3}, {"A": None}, {}, None]
    best = values(spark, [(m,) for m in maps], "salesRank map<string,int>", P.best_sales_entry("salesRank"))
    assert [None if b is None else (b["category"], b["rank"]) for b in best] == [
        ("Books", 10), ("Toys", 5), ("A", 7), ("B", 3), None, None, None]


def test_related_ids_and_lists(spark):
    maps = [{"also_viewed": ["C", "A", None, "A"], "also_bought": ["B"]}, {}, {"x": []}, None, {"x": None, "y": ["Q"]}]
    rows = [(m,) for m in maps]
    schema = "related map<string,array<string>>"
    ids = values(spark, rows, schema, P.related_ids("related"))
    assert ids == [["A", "A", "B", "C"], [], [], None, ["Q"]]
    viewed = values(spark, rows, schema, P.relation_list("related", "also_viewed"))
    assert viewed == [["C", "A", None, "A"], None, None, None, None]


def test_title_tokens(spark):
    titles = ["Red  Mug", " Edge ", "", None, "ÉCOLE Straße"]
    got = values(spark, [(t,) for t in titles], "title string", P.title_tokens("title"))
    assert got == ["red  mug".split(" "), " edge ".split(" "), [""], None, "école straße".split(" ")]


@pytest.mark.parametrize("text,expected", [("one two  three", 3), ("", 0), (None, None)])
def test_custom_function(spark, text, expected):
    from catalog_insights.functions.custom import apply_to, word_count

    got = values(spark, [(text,)], "t string", apply_to("t", word_count, "int"))
    assert got == [expected]


def test_nan_is_not_a_rating(spark):
    df = spark.createDataFrame([(float("nan"),), (2.0,)], "overall double")
    mean = df.select(F.avg(R.present_rating("overall"))).first()[0]
    assert not math.isnan(mean) and mean == 2.0
