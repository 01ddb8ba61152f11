"""Fingerprints that add up, and their likeness."""

from pyspark.sql import functions as F

from salesmith.llm import multiset_hash as mh


def prints(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = mh.add_fingerprint(frame).select("id", "fingerprint").collect()
    return [r["fingerprint"] for r in sorted(rows)]


def test_order_does_not_matter_but_content_does(spark):
    one, other, changed, repeated, none, empty = prints(
        spark, ["a b\nc d\ne", "e\na b\nc d", "a b\nd c\ne", "a b\nc d\ne\ne", None, ""])
    assert one == other
    assert len({tuple(f) for f in (one, changed, repeated, none)}) == 4
    assert none == empty and len(one) == mh.EXACT + mh.WIDTH


def test_insert_and_delete(spark):
    frame = spark.createDataFrame([("x y z\nu v", "q r s\nq r s", "x y z\nu v\nq r s\nq r s")],
                                  "a string, b string, whole string")
    for name in ("a", "b", "whole"):
        frame = mh.add_fingerprint(frame, name, f"{name}_f")
    a, b, whole = (F.col(f"{n}_f") for n in ("a", "b", "whole"))
    row = frame.select((mh.add(a, b) == whole).alias("x"),
                       (mh.subtract(whole, b) == a).alias("y"), mh.to_hex(whole).alias("h")).first()
    assert row["x"] and row["y"]
    assert len(row["h"]) == 8 * mh.EXACT + 4 * mh.WIDTH


def test_likeness_orders_edits(spark):
    """A third replaced is nearer than another text; equal texts are nearest."""
    words = [f"w{i * i % 977}" for i in range(600)]
    text = " ".join(words)
    edited = " ".join(words[:400] + [f"v{i}" for i in range(200)])
    other = " ".join(f"u{i * i % 877}" for i in range(600))
    frame = spark.createDataFrame([(text, text), (text, edited), (text, other), ("", "a"),
                                   (None, "")], "a string, b string")
    frame = mh.add_fingerprint(mh.add_fingerprint(frame, "a", "fa"), "b", "fb")
    same, near, far, empty, none = [
        r[0] for r in frame.select(mh.likeness(F.col("fa"), F.col("fb"))).collect()]
    assert same == 1.0 and none == 1.0 and empty == 0.0
    assert 0.4 < near < 0.9 and far < 0.3


def test_clashing_columns_and_empty_table(spark):
    frame = spark.createDataFrame([], "text string, a long, b long, h string")
    assert mh.add_fingerprint(frame).columns == ["text", "a", "b", "h", "fingerprint"]
    assert mh.add_fingerprint(frame).count() == 0
