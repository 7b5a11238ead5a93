import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwright.functions import arrays
from sparkwright.functions.udfs import apply_to_columns, reduce_by_key_with, running_counts_with_state
from sparkwright.operators.matrices import from_rows, matrix_multiply
from sparkwright.operators.relational import cogroup


def test_matrix_multiply_golden(spark):
    a = from_rows(spark, [[2, 0], [-1, 5], [3, 1]])
    b = from_rows(spark, [[4, -2, 1], [0, 6, 3]])
    got = {(r.i, r.j): r.v for r in matrix_multiply(a, b).collect()}
    assert got == {(0, 0): 8, (0, 1): -4, (0, 2): 2, (1, 0): -4, (1, 1): 32, (1, 2): 14,
                   (2, 0): 12, (2, 1): 0, (2, 2): 6}


def test_array_functions(spark):
    df = spark.createDataFrame([([0.0] * 10, 3), ([1.0, 3.0, 3.0, -1.0], 2)], "x array<double>, y int")
    r = df.select(arrays.softmax("x").alias("p"), arrays.argmax("x").alias("a"),
                  arrays.log_softmax_loss("x", "y").alias("l"), arrays.in_top_k("x", "y", 1).alias("t"),
                  arrays.add_bias("x").alias("b")).collect()
    assert sum(r[0].p) == pytest.approx(1.0) and r[0].l == pytest.approx(math.log(10))
    assert r[1].a == 1 and r[1].t
    assert r[1].b[0] == 1.0 and len(r[1].b) == 5


def test_cogroup_golden(spark):
    left = spark.createDataFrame([("oak", "z"), ("elm", "q"), ("oak", "m"), ("oak", "z")], "k string, v string")
    right = spark.createDataFrame([("fir", "7"), ("elm", "3")], "k string, v string")
    got = {r.k: (r.l, r.r) for r in cogroup(left, right, "k", "v", "v", "l", "r").collect()}
    assert got == {"oak": (["m", "z", "z"], []), "elm": (["q"], ["3"]), "fir": ([], ["7"])}


def test_udf_surface(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0), ("a", 5.0, 6.0)], "k string, x double, y double")
    doubled = apply_to_columns(df, lambda s: s * 2, ["x", "y"], "double").collect()
    assert [(r.x, r.y) for r in doubled] == [(2.0, 4.0), (6.0, 8.0), (10.0, 12.0)]
    summed = reduce_by_key_with(df.repartition(2), "k", "x", lambda s: float(s.sum()), "double").collect()
    assert {r.k: r.x for r in summed} == {"a": 6.0, "b": 3.0}


def test_running_counts_with_state(spark, tmp_path):
    src = tmp_path / "words"
    src.mkdir()
    pd.DataFrame({"word": ["a", "b", "a"]}).to_parquet(src / "part-0.parquet")
    stream = spark.readStream.schema("word string").option("maxFilesPerTrigger", 1).parquet(str(src))
    out = []
    q = (running_counts_with_state(stream).writeStream.outputMode("update")
         .foreachBatch(lambda b, i: out.append(sorted((r.word, r["count"]) for r in b.collect())))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    pd.DataFrame({"word": ["b"]}).to_parquet(src / "part-1.parquet")
    q = (running_counts_with_state(stream).writeStream.outputMode("update")
         .foreachBatch(lambda b, i: out.append(sorted((r.word, r["count"]) for r in b.collect())))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert [x for x in out if x] == [[("a", 2), ("b", 1)], [("b", 2)]]


def test_relu_units_and_dropout(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [-1.0, 0.5])], "id long, x array<double>")
    got = df.select(arrays.relu_units("x", [[1.0, 1.0], [2.0, -1.0]], [0.0, 0.5]).alias("r")).collect()
    assert [r.r for r in got] == pytest.approx([3.0 + 0.5, 0.0 + 0.0])
    big = spark.range(2000).select("id", F.array_repeat(F.lit(1.0), 50).alias("x"))
    dropped = big.select(arrays.dropout("x", 0.9, 7, "id").alias("d"))
    vals = [v for r in dropped.collect() for v in r.d]
    assert all(v == 0.0 or abs(v - 1 / 0.9) < 1e-12 for v in vals)
    share = sum(v > 0 for v in vals) / len(vals)
    assert abs(share - 0.9) < 0.01
    assert big.select(arrays.dropout("x", 1.0, 7, "id").alias("d")).first().d == [1.0] * 50


def _png(path, width, height, rgb_rows):
    """Write a tiny made-up RGB PNG without an imaging library."""
    import struct
    import zlib

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + bytes(v for px in row for v in px) for row in rgb_rows)
    png = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
           + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
    path.write_bytes(png)


def test_tree_sum_matches_direct_sum(spark):
    import numpy as np

    from sparkwright.operators.vectors import tree_sum

    rng = np.random.default_rng(2)
    rows = [(p, k, rng.random(5).tolist()) for p in range(100) for k in range(3)]
    df = spark.createDataFrame(rows, "part int, k int, values array<double>")
    got = {r.k: np.array(r["values"]) for r in tree_sum(df, ["k"], 100, fanout=4).collect()}
    for k in range(3):
        want = np.sum([v for p, kk, v in rows if kk == k], axis=0)
        assert np.allclose(got[k], want)
