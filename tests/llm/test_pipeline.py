"""The corpus pipeline on a small folder.  All texts and keys are made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_all_stages_handle_odd_rows_and_clashing_columns(spark, tmp_path):
    rnd = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rnd.choices(letters, k=rnd.randint(3, 9))) for _ in range(3000)]
    sentence = lambda n: " ".join(rnd.choices(words, k=n)) + "."
    good = [sentence(80) for _ in range(120)]
    junk = [" ".join(rnd.choices(["$$$", "###", "!!!", "win%%", "&&&"], k=80)) for _ in range(60)]
    item, key = sentence(30), "AKIA" + "Q7X2" * 5
    texts = good + junk + [good[0], good[0], f"{good[1]} {item}", f"{good[2]} {key}", None, ""]
    rows = [(None if i == 3 else 5 if i == 6 else i, t, rnd.choice(["en", None]), rnd.choice(["a", "b", None]),
             len(t) if t else None, "w", 1, 2.0) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, words string, place int, shard double"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    out = corpus_pipeline.run(spark, folder)
    kept = out.collect()
    found = {r["text"] for r in kept}
    assert out.columns == [*schema.replace(" long", "").replace(" string", "").replace(" int", "").replace(" double", "").split(", "),
                           "mix_shard", "mix_place"]
    assert all(r["words"] == "w" and r["place"] == 1 and r["shard"] == 2.0 for r in kept)
    assert all(r["n_chars"] == len(r["text"]) for r in kept)
    assert not any(item in t or key in t or "$$$" in t for t in found)
    assert len({t for t in found if t in good}) > 60
