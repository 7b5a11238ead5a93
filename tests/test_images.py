import numpy as np
import pandas as pd
import pytest

from sparkwright.operators import images
from sparkwright.plans import digits


def test_conv_goldens():
    ones3 = np.ones((1, 3, 3, 1))
    k = np.ones((3, 3, 1, 1))
    assert images.conv2d(ones3, k, 1)[0, :, :, 0].tolist() == [[4, 6, 4], [6, 9, 6], [4, 6, 4]]
    assert images.conv2d(np.ones((1, 4, 4, 1)), k, 2)[0, :, :, 0].tolist() == [[9, 6], [6, 4]]


def test_pool_golden_ignores_padding():
    x = -np.arange(1, 10, dtype=float).reshape(1, 3, 3, 1)
    assert images.max_pool(x)[0, :, :, 0].tolist() == [[-1, -3], [-7, -9]]


def brute_conv(img, kernel, stride):
    h, w, c = img.shape
    kh, kw, _, o = kernel.shape
    oh, top, _ = images.same_padding(h, kh, stride)
    ow, left, _ = images.same_padding(w, kw, stride)
    out = np.zeros((oh, ow, o))
    for y in range(oh):
        for x in range(ow):
            for dy in range(kh):
                for dx in range(kw):
                    iy, ix = y * stride - top + dy, x * stride - left + dx
                    if 0 <= iy < h and 0 <= ix < w:
                        out[y, x] += img[iy, ix] @ kernel[dy, dx]
    return out


def test_box_filter_matches_brute_force(spark, sf001):
    src = {r.image_id: np.array(r.pixels, dtype=float).reshape(28, 28, 1)
           for r in digits.digits(spark, sf001).limit(5).collect()}
    got = {r.image_id: np.array(r.pixels) for r in digits.digit_box_filter(spark, sf001).collect() if r.image_id in src}
    for i, img in src.items():
        want = brute_conv(img, np.ones((3, 3, 1, 1)), 1).reshape(-1)
        assert got[i] == pytest.approx(want, abs=1e-4)


def test_photo_maps_and_pool_match_brute_force(spark, sf001):
    photos = {r.photo_id: r for r in digits.photos(spark, sf001).collect()}
    maps = {r.photo_id: r for r in digits.photo_line_feature_maps(spark, sf001).collect()}
    pooled = {r.photo_id: r for r in digits.photo_max_pool(spark, sf001).collect()}
    for pid, p in photos.items():
        img = np.array(p.pixels, dtype=float).reshape(p.height, p.width, p.channels)
        want = brute_conv(img, images.line_kernels(7, p.channels), 2)
        m = maps[pid]
        assert (m.out_height, m.out_width) == want.shape[:2]
        assert np.array(m.vertical) == pytest.approx(want[:, :, 0].reshape(-1), rel=1e-5, abs=1e-2)
        assert np.array(m.horizontal) == pytest.approx(want[:, :, 1].reshape(-1), rel=1e-5, abs=1e-2)
        q = pooled[pid]
        oh, ow = -(-p.height // 2), -(-p.width // 2)
        expect = np.full((oh, ow, p.channels), -np.inf)
        for y in range(p.height):
            for x in range(p.width):
                expect[y // 2, x // 2] = np.maximum(expect[y // 2, x // 2], img[y, x])
        assert np.array(q.pixels) == pytest.approx(expect.reshape(-1), abs=1e-3)


def test_pixel_gram_is_symmetric_and_complete(spark, sf001):
    gram = digits.digit_pixel_gram(spark, sf001)
    assert gram.count() == 784 * 784
    cells = {(r.i, r.j): r.value for r in gram.where("i < 3 AND j < 3").collect()}
    assert all(cells[(i, j)] == pytest.approx(cells[(j, i)]) for i in range(3) for j in range(3))


def many_digits():
    """One large batch of random images."""
    pixels = np.random.default_rng(1).random((1000, 784), np.float32)
    return pixels, pd.DataFrame({"image_id": range(1000), "pixels": list(pixels)})


def test_box_filter_works_on_few_images_at_a_time():
    pixels, batch = many_digits()
    parts = list(digits._box_sum([batch]))
    assert max(map(len, parts)) <= images.IMAGES
    got = pd.concat(parts)
    whole = images.conv2d(pixels.reshape(-1, 28, 28, 1).astype(float), np.ones((3, 3, 1, 1)))
    assert got["image_id"].tolist() == list(range(1000))
    assert np.allclose(np.stack(got["pixels"].tolist()), whole.reshape(1000, -1))


def test_max_pool_works_on_few_images_at_a_time():
    pixels, batch = many_digits()
    parts = list(digits._pool_digits([batch]))
    assert max(map(len, parts)) <= images.IMAGES
    got = pd.concat(parts)
    assert got["image_id"].tolist() == list(range(1000))
    assert (np.stack(got["pixels"].tolist()) == images.max_pool(pixels.reshape(-1, 28, 28, 1)).reshape(1000, -1)).all()
