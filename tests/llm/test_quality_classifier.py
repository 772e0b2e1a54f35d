"""Held-out accuracy of the grader, and odd texts."""

from quoteflow.llm import quality_classifier as qc
from quoteflow.llm import queries


def test_held_out_grades(spark, data_root):
    tables = str(data_root / "sf0.1")
    labels = {r["doc_id"]: 0 if r["toxic"] else 1 + r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [r for r in queries.graded_documents(spark, tables).collect() if r["held_out"] and r["doc_id"] in labels]
    assert len(held) > 1000
    right = {g: [r["kept"] == (g == 2) for r in held if labels[r["doc_id"]] == g] for g in (0, 1, 2)}
    shares = {g: sum(r) / len(r) for g, r in right.items()}
    # this table has about 250 toxic texts to learn from, in four languages
    assert shares[0] > 0.7 and shares[1] > 0.85 and shares[2] > 0.98, shares
    means = [sum(r["expected_grade"] for r in held if labels[r["doc_id"]] == g) / len(right[g]) for g in (0, 1, 2)]
    assert means == sorted(means)
    assert all(r["reaches"][0] >= r["reaches"][1] for r in held)


def test_odd_texts_and_missing_grades(spark):
    rows = [(1, None), (2, ""), (3, "word " * 50000), (3, "word")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    none = qc.learn(df, spark.createDataFrame([(1, 2), (3, None)], "doc_id long, grade int"))
    assert [(r["expected_grade"], r["kept"]) for r in qc.grade(df, none).collect()] == [(0.0, False)] * 4
    assert qc.grade(df.limit(0), none).count() == 0
