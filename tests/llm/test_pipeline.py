"""The corpus pipeline on small texts made up for these tests, with repeated rows and missing ids."""

from collections import Counter

import numpy as np

import corpus_pipeline

rng = np.random.default_rng(12)
WORDS = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 7))) for _ in range(300)]


def prose():
    return " ".join(" ".join(rng.choice(WORDS, 12)).capitalize() + "." for _ in range(12))


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = prose(), prose(), prose()
    rows = [(1, one), (1, one), (None, one), (None, one), (7, one), (None, two), (None, two + " More."), (3, three), (4, ""), (5, None)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, n int").repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r["text"] or "")[:20] for r in got) == Counter([one[:20], two[:20], three[:20], "", ""])
    assert {r["doc_id"] for r in got if r["text"] == one} == {1}


def test_run_packs_what_the_stages_keep(spark, tmp_path):
    texts = [prose() for _ in range(6)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, texts[0], "one two", None, "", texts[1] + " " + texts[5]])]
    rows += [rows[2], (None, texts[3], None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[5]), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(range(5))
    assert len({r["sequence_id"] for r in got}) == 1
