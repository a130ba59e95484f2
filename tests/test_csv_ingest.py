"""CSV exports read back by header name, with missing-value words nulled and bad rows quarantined."""

import os

from catalog_insights.plans import jobs
from catalog_insights.sources import csv, sinks
from catalog_insights.sources.tables import PRODUCT_COLUMNS, REVIEW_COLUMNS


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reviews_round_trip(spark, scratch_dir):
    # Made-up review rows: quoted commas, doubled quotes, a line break, tokens, NaN and an unreadable number.
    header = "overall,reviewText,asin,reviewerID,reviewerName,helpful,summary,unixReviewTime,reviewTime\n"
    body = (
        '5.0,"Great, really ""great""\nsecond line",B0A,A1,"Ann, B.","[2, 3]","",1200000000.0,"01 5, 2009"\n'
        'NaN,NA,B0B,A2,N/A,,null,NaN,unknown date\n'
        'five,text,B0C,A3,Cy,"[1, 1]",s,1.0,"02 6, 2011"\n'
    )
    write(os.path.join(scratch_dir, "reviews", "part-0.csv"), header + body)
    got = csv.ingest_reviews(spark, os.path.join(scratch_dir, "reviews"))
    rows = sorted((r.asDict() for r in got.rows.collect()), key=lambda r: r["asin"])
    assert got.rows.columns == REVIEW_COLUMNS
    assert rows[0] == {
        "reviewerID": "A1", "asin": "B0A", "reviewerName": "Ann, B.", "helpful": "[2, 3]",
        "reviewText": 'Great, really "great"\nsecond line', "overall": 5.0, "summary": None,
        "unixReviewTime": 1200000000.0, "reviewTime": "01 5, 2009",
    }
    assert rows[1] == {
        "reviewerID": "A2", "asin": "B0B", "reviewerName": None, "helpful": None, "reviewText": None,
        "overall": None, "summary": None, "unixReviewTime": None, "reviewTime": "unknown date",
    }
    bad = [r["record"] for r in got.quarantine.collect()]
    assert len(bad) == 1 and bad[0].startswith("A3,B0C")


def test_products_literal_fields(spark, scratch_dir):
    # Made-up catalogue rows in Python literal notation, including None ranks and apostrophes.
    header = ",".join(reversed(PRODUCT_COLUMNS)) + "\n"
    lines = [
        ["d1", "", "{'also_viewed': ['B0B', 'B0B'], 'also_bought': []}", "{'Books': 10, 'Toys': None}",
         "[['Books', 'Fiction'], [\"Children's Music\"]]", "12.5", "Red  Mug", "B0A"],
        ["", "NA", "{}", "{}", "[[]]", "", "", "B0B"],
        ["", "", "", "", "[['']]", "0", "unknown", "B0C"],
        ["", "", "{'also_viewed': ['x'", "", "", "1", "t", "B0D"],
    ]

    def field(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v

    body = "".join(",".join(field(v) for v in line) + "\n" for line in lines)
    write(os.path.join(scratch_dir, "products", "part-0.csv"), header + body)
    got = csv.ingest_products(spark, os.path.join(scratch_dir, "products"))
    rows = {r["asin"]: r.asDict() for r in got.rows.collect()}
    assert set(rows) == {"B0A", "B0B", "B0C"}
    a = rows["B0A"]
    assert a["categories"] == [["Books", "Fiction"], ["Children's Music"]]
    assert a["salesRank"] == {"Books": 10, "Toys": None}
    assert a["related"] == {"also_viewed": ["B0B", "B0B"], "also_bought": []}
    assert (a["price"], a["title"], a["brand"], a["description"]) == (12.5, "Red  Mug", None, "d1")
    assert rows["B0B"]["categories"] == [[]] and rows["B0B"]["salesRank"] == {} and rows["B0B"]["related"] == {}
    assert rows["B0B"]["title"] is None and rows["B0B"]["price"] is None
    assert rows["B0C"]["categories"] == [[""]] and rows["B0C"]["related"] is None
    assert [r["record"].split(",")[0] for r in got.quarantine.collect()] == ["B0D"]


def test_price_is_double(spark, scratch_dir):
    header = ",".join(PRODUCT_COLUMNS) + "\n"
    body = "B0A,t,1.5,,,,,\nB0B,u,N/A,,,,,\n"
    write(os.path.join(scratch_dir, "p2", "part-0.csv"), header + body)
    got = csv.ingest_products(spark, os.path.join(scratch_dir, "p2"))
    types = dict(got.rows.dtypes)
    assert types["price"] == "double" and types["title"] == "string"


def test_files_may_order_their_columns_differently(spark, scratch_dir):
    # Made-up reviews with quotes, commas and line breaks, as uniform and as mixed files.
    rows = [[f"r{i}", "B1", "n", "[1, 2]", f'line {i}\n"quoted", text', str(i % 5), "", "0", "06 1, 2006"] for i in range(12)]
    quoted = lambda fields: ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    for folder, turns in (("uniform", [0, 0, 0]), ("mixed", [0, 4, 7])):
        for k, turn in enumerate(turns):
            lines = [REVIEW_COLUMNS, *rows[4 * k : 4 * k + 4]]
            write(os.path.join(scratch_dir, folder, f"part {k}.csv"), "".join(quoted(x[turn:] + x[:turn]) + "\n" for x in lines))
    found = [csv.ingest_reviews(spark, os.path.join(scratch_dir, folder)) for folder in ("uniform", "mixed")]
    uniform, mixed = (sorted(map(tuple, f.rows.collect())) for f in found)
    assert uniform == mixed and len(mixed) == 12 and mixed[0][4] == 'line 0\n"quoted", text'
    assert found[1].quarantine.count() == 0


def test_exports_are_parsed_again_only_for_unreadable_records(spark, scratch_dir, monkeypatch):
    plans, write_text = [], sinks.write_text

    def recorded(lines, path):
        plans.append(lines._jdf.queryExecution().optimizedPlan().toString())
        return write_text(lines, path)

    monkeypatch.setattr(sinks, "write_text", recorded)
    # Made-up records; the last one of each kind is unreadable on purpose.
    reviews = ",".join(REVIEW_COLUMNS) + "\nu1,A,n,,t,5.0,s,0.0,d\nu2,,n,,t,,s,,d\n"
    products = ",".join(PRODUCT_COLUMNS) + "\nA,t,1.5,[['Books']],,,b,d\nA,t,1.5,[['Books']],,,b,d\n"
    cases = [
        (jobs.ingest_reviews_csv, "reviews", reviews, "u3,B,n,,t,five,s,0.0,d"),
        (jobs.ingest_products_csv, "products", products, "B,t,1.5,[['Books',,,b,d"),
    ]
    for ingest, name, good, bad in cases:
        for kind, text, held in (("good", good, []), ("bad", f"{good}{bad}\n", [bad[0]])):
            at = os.path.join(scratch_dir, f"{name}-{kind}")
            write(f"{at}/in/a.csv", text)
            assert ingest(spark, f"{at}/in", f"{at}/rows", f"{at}/held").count() == 2
            assert [r["value"][0] for r in spark.read.text(f"{at}/held").collect()] == held
    assert ["csv" in p for p in plans] == [False, True, False, True]
