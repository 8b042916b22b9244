"""The whole pipeline over a small folder: each stage's decision shows in the mix."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from marginkit.llm.tables import read


def test_every_stage_takes_effect(spark, sf_dir, tmp_path):
    given = read(spark, sf_dir, "documents")
    for name in ("labels", "benchmark"):
        read(spark, sf_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    item = read(spark, sf_dir, "benchmark").filter("text is not null").orderBy("item_id").first().text
    # Made-up documents for the test; the words of the long one occur nowhere else.
    clean = " ".join(f"lantern{n} harbour{n} meadow{n}" for n in range(60))
    planted = {
        -1: clean,
        -2: clean,
        -3: f"Notes of the week. {item} More of it follows.",
        -4: "Write to the editor at jane.roe@example.org before the meeting on " + clean[::-1],
    }
    first = given.filter("text is not null").first()
    rows = [tuple(doc_id if c == "doc_id" else text if c == "text" else "planted" if c == "source" else first[c] for c in given.columns) for doc_id, text in planted.items()]
    docs = given.unionByName(spark.createDataFrame(rows, given.schema))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    mixed = corpus_pipeline.run(spark, str(tmp_path)).cache()
    assert set(mixed.columns) == {*given.columns, "copy"}
    kept = {r.doc_id: r for r in mixed.filter("doc_id < 0").collect()}
    assert set(kept) == {-2, -4}
    assert kept[-2].text == clean
    assert "jane.roe" not in kept[-4].text and kept[-4].n_chars == len(kept[-4].text)
    toxic = read(spark, sf_dir, "labels").groupBy("doc_id").agg(F.min("toxic").alias("toxic")).filter("toxic = 1")
    # The scores are not perfect, but nearly all labelled toxic documents go.
    assert mixed.join(toxic, "doc_id", "left_semi").select("doc_id").distinct().count() <= toxic.count() / 4
