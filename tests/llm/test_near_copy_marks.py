"""Only the texts of compared pairs are hashed again; they are picked by marks, not by moving all texts."""

from types import SimpleNamespace

from caudal.llm.jaccard import emit_sets, mark_of, marked_only, marks


def test_texts_of_wanted_ids_pass_and_others_do_not(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(500)] + [(None, "text without id")], "id long, text string")
    wanted = SimpleNamespace(value=marks(docs.where("id % 50 = 7 or id is null"), "id"))
    rows = docs.select("text", mark_of("id").alias("mark")).toArrow().to_batches()
    same = lambda batches: (b.select(["text"]) for b in batches)
    found = [text for batch in marked_only(same, wanted)(iter(rows)) for text in batch.column(0).to_pylist()]
    assert sorted(found) == sorted([f"text number {i}" for i in range(7, 500, 50)] + ["text without id"])
    assert sum(b.num_rows for b in marked_only(emit_sets(5), wanted)(iter(rows))) == 11
