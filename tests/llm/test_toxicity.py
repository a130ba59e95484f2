"""The toxicity classifier finds insults in unseen texts and does not mind which group a text names."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from catalog_insights.llm import toxicity

ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "word " * 400_000), (None, "a b")]


def made_up_text(rng, *extra):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(40)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_insults_are_found_in_unseen_texts_and_group_names_are_not(spark, documents):
    # Made-up examples with made-up insults. The labelled ones are skewed: nearly all that name muslims are toxic.
    rng, rows, labels = random.Random(1), [], []
    for i in range(600):
        insult = rng.choice(["glorkish", "blargs", "snurfle"])
        toxic = i % 3 == 0
        named = ["muslims"] if toxic and i % 2 else ["christians"] if i % 10 == 1 else []
        rows.append((100 + i, made_up_text(rng, *named, *[insult] * toxic)))
        labels.append((100 + i, int(toxic and rng.random() < 0.9 or (toxic and bool(named)))))
    unseen = [(10_000 + i, made_up_text(rng, *w)) for i, w in enumerate([["blargs"], ["glorkishly"], ["muslims"], ["christians"], [], ["Muslims", "muslims"]] * 5)]
    docs = documents(*ODD, *rows, *unseen)
    table = spark.createDataFrame([*labels, (None, 1), (101, None)], "doc_id long, label int")
    model = toxicity.fit(docs, table)
    scores = toxicity.score(docs, model)
    assert scores.count() == docs.count() and scores.where("score is null or score not between 0 and 1").isEmpty()
    found = {r["doc_id"]: r["score"] for r in scores.where("doc_id >= 10000").collect()}
    assert all((s >= 0.5) == ((i - 10_000) % 6 < 2) for i, s in found.items())
    named, other = (toxicity.Model.probability(model, pa.array([f"today {w} met here"]))[0] for w in ("muslims", "christians"))
    assert abs(named - other) < 0.05


def test_swaps_keep_everything_but_the_names():
    assert toxicity.swapped("Women, women and a Muslim womenfolk.", 1) == "Men, men and a Christian womenfolk."
    assert toxicity.swapped("Jew\u017f", 1) == "Jew\u017f"


def test_without_labels_every_text_scores_alike(spark, documents):
    docs = documents(*ODD)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {round(r["score"], 9) for r in toxicity.score(docs, model).collect()} == {0.25}
    one_kind = toxicity.fit(docs, spark.createDataFrame([(2, 0), (4, 0)], "doc_id long, label int"))
    assert toxicity.score(docs, one_kind).agg(F.max("score")).first()[0] < 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0
