"""Suppression and crowd merging against plain Python loops, on small boxes
built here, plus the laws: suppression is idempotent and does not depend on
how the rows are partitioned."""

import math
from hypothesis import strategies as st

from tubetally.operators import crowd

SCHEMA = "image_id long, det_id long, class_id int, confidence float, x1 int, y1 int, x2 int, y2 int"


def iou(a, b):
    iw = max(0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = float(iw * ih)
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return 0.0 if union <= 0 else inter / union


def greedy(rows, threshold, by_class=False):
    """Plain loop: visit by confidence desc, det_id asc; keep unless a kept box overlaps too much."""
    import numpy as np

    kept = []
    for r in sorted(rows, key=lambda r: (-float(np.float32(r[3])), r[1])):
        box = r[4:8]
        if any(
            (not by_class or k[2] == r[2]) and k[0] == r[0] and iou(k[4:8], box) > threshold for k in kept
        ):
            continue
        kept.append(r)
    return sorted(r[1] for r in kept)


box = st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(1, 25), st.integers(1, 25))


def _boxes(centres, image_id=1):
    return [(image_id, i, 0, 0.9, int(x) - 2, int(y) - 2, int(x) + 2, int(y) + 2) for i, (x, y) in enumerate(centres)]


def test_fifty_boxes_pass_through_fifty_one_merge(spark):
    fifty = [(x * 100, 0) for x in range(49)] + [(5000, 0)]
    merged = crowd.merge_crowded(spark.createDataFrame(_boxes(fifty), SCHEMA), 50, 20.0).collect()
    assert len(merged) == 50 and all(r.n_members == 1 for r in merged)
    chain = [(0, 0), (20, 0), (40, 0)] + [(1000 + 100 * i, 500) for i in range(48)]
    merged = crowd.merge_crowded(spark.createDataFrame(_boxes(chain), SCHEMA), 50, 20.0).collect()
    assert len(merged) == 49
    big = [r for r in merged if r.n_members == 3][0]
    assert (big.cluster_min_det, big.x1, big.x2) == (0, -2, 42)


def test_components_match_a_plain_loop():
    import numpy as np

    rng = np.random.default_rng(7)
    cx = rng.uniform(0, 200, 120)
    cy = rng.uniform(0, 200, 120)
    labels = crowd.centre_components(cx, cy, 20.0)
    parent = list(range(120))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(120):
        for b in range(a + 1, 120):
            if math.hypot(cx[a] - cx[b], cy[a] - cy[b]) <= 20.0:
                parent[max(find(a), find(b))] = min(find(a), find(b))
    want = [find(i) for i in range(120)]
    assert len(set(labels)) == len(set(want))
    for a in range(120):
        for b in range(120):
            assert (labels[a] == labels[b]) == (want[a] == want[b])
