"""Jobs over digit images (``digit_images``, 28 x 28 grey) and photos (``photos``):
pixel statistics, convolution and pooling, the pixel Gram matrix, and
shuffled mini-batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import images
from sparkwright.operators.sampling import epoch_minibatches
from sparkwright.sources.tables import read_table

SIDE = 28
PIXELS = SIDE * SIDE
BATCH_SEED = 42


def digits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_images")


def digit_pixel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per label: images, and mean, population deviation, max and min over all pixels.

    Each image is first reduced to its pixel count, sum, sum of squares, max
    and min with array expressions, so the aggregation sees one row per image
    rather than one per pixel.
    """
    px = F.transform("pixels", lambda x: x.cast("double"))
    per_image = digits(spark, root).select(
        "label", F.size("pixels").alias("n"),
        F.aggregate(px, F.lit(0.0), lambda a, x: a + x).alias("s1"),
        F.aggregate(px, F.lit(0.0), lambda a, x: a + x * x).alias("s2"),
        F.array_max(px).alias("mx"), F.array_min(px).alias("mn"))
    g = per_image.groupBy("label").agg(F.count(F.lit(1)).alias("images"), F.sum("n").alias("n"),
                                       F.sum("s1").alias("s1"), F.sum("s2").alias("s2"),
                                       F.max("mx").alias("max"), F.min("mn").alias("min"))
    mean = F.col("s1") / F.col("n")
    var = F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0))
    return g.select("label", "images", mean.alias("mean"), F.sqrt(var).alias("std"), "max", "min")


DIGIT_PIXEL_SUMMARY_SQL = r"""
SELECT label, count(DISTINCT image_id)::BIGINT AS images, avg(v) AS mean, stddev_pop(v) AS std,
       max(v) AS max, min(v) AS min
FROM (SELECT label, image_id, unnest(pixels)::DOUBLE AS v FROM digit_images) GROUP BY label
"""


def pixel_bin(x) -> F.Column:
    """Bin ``b`` of ``[b/10, (b+1)/10)`` by comparing the widened value with each edge; 1.0 is in bin 9."""
    v = x.cast("double")
    expr = F.when(v >= F.lit(0.9), F.lit(9))
    for b in range(8, 0, -1):
        expr = expr.when(v >= F.lit(b / 10), F.lit(b))
    return expr.otherwise(F.lit(0))


def digit_pixel_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram of pixel intensity per label (zero counts included).

    Each pixel is binned once, each image then contributes a 10-entry count
    vector computed with array expressions; only those vectors are exploded
    and summed.
    """
    bins = F.transform("pixels", pixel_bin)
    per_image = (digits(spark, root).select("label", bins.alias("bins"))
                 .select("label", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(9)),
                                                           lambda b: F.size(F.filter("bins", lambda x: x == b))))
                         .alias("bin", "n")))
    return (per_image.groupBy("label", F.col("bin").cast("int").alias("bin"))
            .agg(F.sum("n").cast("long").alias("pixels")))


DIGIT_PIXEL_HISTOGRAM_SQL = r"""
WITH p AS (SELECT label, unnest(pixels)::DOUBLE AS v FROM digit_images),
b AS (SELECT label, CASE """ + " ".join(f"WHEN v >= {b / 10!r} THEN {b}" for b in range(9, 0, -1)) + r""" ELSE 0 END AS bin
      FROM p),
c AS (SELECT label, bin, count(*) AS n FROM b GROUP BY ALL),
l AS (SELECT DISTINCT label FROM digit_images)
SELECT l.label, g.bin::INTEGER AS bin, coalesce(c.n, 0)::BIGINT AS pixels
FROM l CROSS JOIN range(10) g(bin) LEFT JOIN c ON c.label = l.label AND c.bin = g.bin
"""


def _box_sum(batches):
    kernel = np.ones((3, 3, 1, 1))
    for pdf in images.few_at_a_time(batches):
        out = images.conv2d(images.stack_square(pdf["pixels"], SIDE), kernel, 1)
        yield pd.DataFrame({"image_id": pdf["image_id"].to_numpy(),
                            "pixels": list(out.reshape(len(pdf), -1).astype(np.float32))})


def digit_box_filter(spark: SparkSession, root: str) -> DataFrame:
    """3 x 3 box sum of every digit, stride 1, zero padding keeping 28 x 28."""
    return digits(spark, root).select("image_id", "pixels").mapInPandas(
        _box_sum, "image_id bigint, pixels array<float>")


DIGIT_BOX_FILTER_SQL = r"""
WITH c AS (SELECT image_id, z[1] // 28 AS y, z[1] % 28 AS x, z[2]::DOUBLE AS v
           FROM (SELECT image_id, unnest(list_zip(range(784), pixels)) AS z FROM digit_images)),
o AS (SELECT a.image_id, a.y, a.x, sum(b.v) AS s FROM c a JOIN c b
      ON a.image_id = b.image_id AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
      GROUP BY ALL)
SELECT image_id, list(s::FLOAT ORDER BY y, x) AS pixels FROM o GROUP BY image_id
"""


def _pool_digits(batches):
    for pdf in images.few_at_a_time(batches):
        out = images.max_pool(images.stack_square(pdf["pixels"], SIDE), 2, 2)
        yield pd.DataFrame({"image_id": pdf["image_id"].to_numpy(),
                            "pixels": list(out.reshape(len(pdf), -1).astype(np.float32))})


def digit_max_pool(spark: SparkSession, root: str) -> DataFrame:
    """2 x 2 max pooling with stride 2 of every digit (14 x 14 out)."""
    return digits(spark, root).select("image_id", "pixels").mapInPandas(
        _pool_digits, "image_id bigint, pixels array<float>")


DIGIT_MAX_POOL_SQL = r"""
WITH p AS (SELECT image_id, unnest(list_zip(range(len(pixels)), pixels)) AS z FROM digit_images),
b AS (SELECT image_id, (z[1] // 28) // 2 AS bi, (z[1] % 28) // 2 AS bj, max(z[2]) AS m FROM p GROUP BY ALL)
SELECT image_id, list(m ORDER BY bi, bj) AS pixels FROM b GROUP BY image_id
"""


def _partial_gram(batches):
    """One task's ``X'X``, emitted as upper-triangle rows ``(part, i, values = G[i, i:])``."""
    from pyspark import TaskContext

    acc = None
    for b in batches:
        if b.num_rows == 0:
            continue
        x = np.asarray(b.column("pixels").flatten().to_numpy(zero_copy_only=False),
                       dtype=np.float64).reshape(b.num_rows, PIXELS)
        g = x.T @ x
        acc = g if acc is None else acc + g
    if acc is None:
        return
    part = TaskContext.get().partitionId() if TaskContext.get() else 0
    values = pa.array([acc[i, i:] for i in range(PIXELS)], pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(np.full(PIXELS, part, dtype=np.int32)),
                                      pa.array(np.arange(PIXELS, dtype=np.int32)), values],
                                     names=["part", "i", "values"])


def digit_pixel_gram(spark: SparkSession, root: str) -> DataFrame:
    """``X'X`` over the training digits as ``(i, j, value)`` for all 784 x 784 pairs.

    Each task multiplies its own rows into a partial matrix (upper triangle
    only, by symmetry, one row vector per pixel ``i``). With many partitions
    the partials are first summed in a tree of at most 32 per group
    (``operators.vectors.tree_reduce``); the at most 32 left per row are
    exploded into cells and summed by a JVM aggregation. The lower triangle
    is mirrored at the end.
    """
    from sparkwright.operators.vectors import tree_reduce

    train = digits(spark, root).where(F.col("split") == "train").select("pixels")
    parts = train.rdd.getNumPartitions()
    partial = train.mapInArrow(_partial_gram, "part int, i int, values array<double>")
    reduced = tree_reduce(partial, ["i"], parts)
    cells = reduced.select("i", F.posexplode("values").alias("k", "value"))
    upper = (cells.groupBy("i", (F.col("i") + F.col("k")).cast("int").alias("j"))
             .agg(F.sum("value").alias("value")))
    lower = upper.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "value")
    return upper.unionByName(lower)


DIGIT_PIXEL_GRAM_SQL = r"""
WITH p AS (SELECT image_id, unnest(list_zip(range(784), pixels)) AS z FROM digit_images WHERE split = 'train')
SELECT a.z[1]::INTEGER AS i, b.z[1]::INTEGER AS j, sum(a.z[2]::DOUBLE * b.z[2]::DOUBLE) AS value
FROM p a JOIN p b USING (image_id) GROUP BY 1, 2
"""


def digit_minibatches(spark: SparkSession, root: str, batch_size: int = 50, epochs: int = 3,
                      seed: int = BATCH_SEED) -> DataFrame:
    """Shuffled fixed-size batches of the training digits for each epoch."""
    train = digits(spark, root).where(F.col("split") == "train").select("image_id")
    return epoch_minibatches(train, "image_id", batch_size, list(range(epochs)), seed)


def photos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "photos")


def _photo_image(row) -> np.ndarray:
    return np.asarray(row["pixels"], dtype=np.float64).reshape(1, row["height"], row["width"], row["channels"])


def _line_maps(batches):
    for pdf in images.few_at_a_time(batches):
        out = []
        for _, row in pdf.iterrows():
            img = _photo_image(row)
            maps = images.conv2d(img, images.line_kernels(7, int(row["channels"])), stride=2)[0]
            out.append({"photo_id": row["photo_id"], "out_height": maps.shape[0], "out_width": maps.shape[1],
                        "vertical": maps[:, :, 0].reshape(-1).astype(np.float32),
                        "horizontal": maps[:, :, 1].reshape(-1).astype(np.float32)})
        yield pd.DataFrame(out, columns=["photo_id", "out_height", "out_width", "vertical", "horizontal"])


def photo_line_feature_maps(spark: SparkSession, root: str) -> DataFrame:
    """Vertical and horizontal 7 x 7 line filters over all channels, stride 2, SAME padding."""
    return photos(spark, root).mapInPandas(
        _line_maps, "photo_id bigint, out_height int, out_width int, vertical array<float>, horizontal array<float>")


def _photo_pool(batches):
    for pdf in images.few_at_a_time(batches):
        out = []
        for _, row in pdf.iterrows():
            pooled = images.max_pool(_photo_image(row), 2, 2)[0]
            out.append({"photo_id": row["photo_id"], "out_height": pooled.shape[0], "out_width": pooled.shape[1],
                        "channels": pooled.shape[2], "pixels": pooled.reshape(-1).astype(np.float32)})
        yield pd.DataFrame(out, columns=["photo_id", "out_height", "out_width", "channels", "pixels"])


def photo_max_pool(spark: SparkSession, root: str) -> DataFrame:
    """2 x 2 max pooling with stride 2 per channel; padded cells ignored."""
    return photos(spark, root).mapInPandas(
        _photo_pool, "photo_id bigint, out_height int, out_width int, channels int, pixels array<float>")


PHOTO_MAX_POOL_SQL = r"""
WITH p AS (SELECT photo_id, height, width, channels, unnest(list_zip(range(len(pixels)), pixels)) AS z FROM photos),
c AS (SELECT photo_id, height, width, channels, (z[1] // channels) // width AS y, (z[1] // channels) % width AS x,
             z[1] % channels AS ch, z[2] AS v FROM p),
m AS (SELECT photo_id, height, width, channels, y // 2 AS i, x // 2 AS j, ch, max(v) AS v FROM c GROUP BY ALL)
SELECT photo_id, ((height + 1) // 2)::INTEGER AS out_height, ((width + 1) // 2)::INTEGER AS out_width,
       channels, list(v ORDER BY i, j, ch) AS pixels
FROM m GROUP BY photo_id, height, width, channels
"""


PHOTO_LINE_FEATURE_MAPS_SQL = r"""
WITH g AS (SELECT photo_id, (height + 1) // 2 AS oh, (width + 1) // 2 AS ow,
                  greatest(((height + 1) // 2 - 1) * 2 + 7 - height, 0) // 2 AS top,
                  greatest(((width + 1) // 2 - 1) * 2 + 7 - width, 0) // 2 AS lft FROM photos),
cells AS (SELECT photo_id, (z[1] // channels) // width AS yy, (z[1] // channels) % width AS xx, z[2]::DOUBLE AS v
          FROM (SELECT photo_id, channels, width, unnest(list_zip(range(len(pixels)), pixels)) AS z FROM photos)),
px AS (SELECT photo_id, yy, xx, sum(v) AS v FROM cells GROUP BY ALL),
pg AS (SELECT px.*, g.oh, g.ow, g.top, g.lft FROM px JOIN g USING (photo_id)),
vert AS (SELECT photo_id, y * ow + (xx + lft - 3) // 2 AS q, v
         FROM (SELECT *, unnest(range(greatest(0, (yy + top - 5) // 2), least(oh - 1, (yy + top) // 2) + 1)) AS y
               FROM pg WHERE xx + lft - 3 >= 0 AND (xx + lft - 3) % 2 = 0 AND (xx + lft - 3) // 2 < ow)),
horz AS (SELECT photo_id, ((yy + top - 3) // 2) * ow + x AS q, v
         FROM (SELECT *, unnest(range(greatest(0, (xx + lft - 5) // 2), least(ow - 1, (xx + lft) // 2) + 1)) AS x
               FROM pg WHERE yy + top - 3 >= 0 AND (yy + top - 3) % 2 = 0 AND (yy + top - 3) // 2 < oh)),
vs AS (SELECT photo_id, q, sum(v) AS v FROM vert GROUP BY ALL),
hs AS (SELECT photo_id, q, sum(v) AS v FROM horz GROUP BY ALL),
grid AS (SELECT photo_id, oh, ow, unnest(range(oh * ow)) AS q FROM g)
SELECT grid.photo_id, grid.oh::INTEGER AS out_height, grid.ow::INTEGER AS out_width,
       list(coalesce(vs.v, 0)::FLOAT ORDER BY grid.q) AS vertical,
       list(coalesce(hs.v, 0)::FLOAT ORDER BY grid.q) AS horizontal
FROM grid LEFT JOIN vs ON vs.photo_id = grid.photo_id AND vs.q = grid.q
          LEFT JOIN hs ON hs.photo_id = grid.photo_id AND hs.q = grid.q
GROUP BY grid.photo_id, grid.oh, grid.ow
"""
