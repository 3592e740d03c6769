"""Pixel rules on small arrays built here, and Spark jobs against slow loops."""

import numpy as np

from tubetally.functions import bmp, components, pixels


def test_bmp_round_trip_and_rejections():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, (7, 5, 3), dtype=np.uint8)
    data = bmp.encode(img)
    assert np.array_equal(bmp.decode(data), img)
    assert bmp.decode(data[:-1]) is None
    assert bmp.decode(b"") is None and bmp.decode(None) is None
    assert bmp.decode(b"PK" + data[2:]) is None


def test_flat_image_has_no_edges_and_overlay_keeps_it():
    flat = np.full((32, 32, 3), 90, np.uint8)
    edges = pixels.edge_map(flat)
    assert edges.max() == 0
    assert np.array_equal(pixels.overlay_edges(flat, edges), flat)


def test_overlay_threshold_is_strict_at_120():
    img = np.full((5, 5, 3), 200, np.uint8)
    edges = np.zeros((5, 5), np.uint8)
    edges[2, 2] = 120
    assert np.array_equal(pixels.overlay_edges(img, edges), img)
    edges[2, 2] = 121
    out = pixels.overlay_edges(img, edges)
    assert out[2, 2].tolist() == [0, 0, 0]
    assert out[1, 1].tolist() == [0, 0, 0]
    assert out[0, 0].tolist() == [200, 200, 200]


def test_dilation_two_by_two_looks_up_and_left():
    img = np.zeros((4, 4), np.uint8)
    img[1, 1] = 9
    out = pixels.dilate(img, 2, anchor=1)
    assert sorted(zip(*np.nonzero(out))) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_diagonal_neighbours_form_one_blob():
    mask = np.eye(5, dtype=bool)
    assert components.count_components(*components.mask_runs(mask)) == 1
    mask = np.zeros((4, 4), bool)
    mask[0, 0] = mask[0, 2] = mask[2, 0] = True
    assert components.count_components(*components.mask_runs(mask)) == 3


def _bfs_count(mask):
    seen = np.zeros_like(mask, bool)
    h, w = mask.shape
    n = 0
    for y in range(h):
        for x in range(w):
            if mask[y, x] and not seen[y, x]:
                n += 1
                stack = [(y, x)]
                seen[y, x] = True
                while stack:
                    cy, cx = stack.pop()
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = cy + dy, cx + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                                seen[ny, nx] = True
                                stack.append((ny, nx))
    return n


def test_components_match_a_flood_fill():
    rng = np.random.default_rng(3)
    for _ in range(20):
        mask = rng.random((23, 31)) > 0.6
        assert components.count_components(*components.mask_runs(mask)) == _bfs_count(mask)


def test_bilinear_resize_within_one_grey_level_of_exact():
    rng = np.random.default_rng(9)
    img = rng.integers(0, 256, (10, 7, 3), dtype=np.uint8)
    out = pixels.resize_bilinear(img, 16, 16)
    for v in (0, 5, 15):
        for u in (0, 3, 15):
            sy = min(max((v + 0.5) * 10 / 16 - 0.5, 0), 9)
            sx = min(max((u + 0.5) * 7 / 16 - 0.5, 0), 6)
            y0, x0 = int(np.floor(sy)), int(np.floor(sx))
            y1, x1 = min(y0 + 1, 9), min(x0 + 1, 6)
            fy, fx = sy - y0, sx - x0
            exact = (img[y0, x0] * (1 - fx) + img[y0, x1] * fx) * (1 - fy) + (img[y1, x0] * (1 - fx) + img[y1, x1] * fx) * fy
            assert np.allclose(out[v, u], exact, atol=1e-9)


def test_header_with_overflowing_size_is_unreadable_not_an_error(spark):
    import struct

    from pyspark.sql import functions as F

    # A made-up junk body: BMP magic with a width and height near 2**31.
    junk = b"BM" + b"\0" * 8 + struct.pack("<I", 54) + struct.pack("<I", 40) + struct.pack("<ii", 2**31 - 1, 2**31 - 1)
    junk += struct.pack("<HHI", 1, 24, 0) + b"\0" * 20
    df = spark.createDataFrame([(1, junk)], "image_id long, content binary")
    row = df.select(bmp.header_columns(F.col("content")).alias("h")).collect()[0].h
    assert row.readable is False and row.width is None
    assert bmp.decode(junk) is None
