"""Detection metrics against a plain-Python evaluation, and the laws of
shuffled training batches, on the small scale tables."""

import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tubetally.operators.datasets import training_batches
from tubetally import jobs
from tubetally.functions import bmp


def _tables(scale):
    d = data_dir(scale)
    return {n: pq.read_table(f"{d}/{n}.parquet").to_pylist() for n in ("photos", "label_files", "detections")}


def _label_path(path):
    txt = re.sub(r"\.[^./]*$", ".txt", path)
    return re.sub(r"^(data/pipes/[^/]+/)images/([^/]+)$", r"\1labels/\2", txt)


def _iou(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return 0.0 if union <= 0 else inter / union


def plain_metrics(t):
    labels = {r["path"]: r["text"] for r in t["label_files"]}
    sizes = {}
    for p in t["photos"]:
        path = p["path"]
        if not re.match(r"^data/pipes/[^/]+/images/[^/]+$", path) or not re.search(r"\.(jpg|jpeg|png|bmp)$", path.lower()):
            continue
        img = bmp.decode(p["content"])
        if img is None or _label_path(path) not in labels:
            continue
        sizes[p["image_id"]] = (img.shape[1], img.shape[0], labels[_label_path(path)])
    truth = defaultdict(list)
    for image_id, (w, h, text) in sizes.items():
        for line_no, line in enumerate(text.split("\n"), start=1):
            tok = line.split()
            if not tok or not re.fullmatch(r"[+-]?[0-9]+", tok[0]) or len(tok) < 5:
                continue
            try:
                cx, cy, bw, bh = (float(v) for v in tok[1:5])
            except ValueError:
                continue
            cls = int(tok[0])
            if 0 <= cls <= 6:
                truth[(image_id, cls)].append((line_no, ((cx - bw / 2) * w, (cy - bh / 2) * h, (cx + bw / 2) * w, (cy + bh / 2) * h)))
    dets = {}
    for d in t["detections"]:
        if d["image_id"] in sizes and 0 <= d["class_id"] <= 6:
            dets[d["det_id"]] = d
    scored = defaultdict(set)
    for d in t["detections"]:
        if d["image_id"] in sizes:
            scored[d["model"]].add(d["image_id"])
    out = {}
    for model, images in scored.items():
        for cls in range(7):
            gts = {i: truth.get((i, cls), []) for i in images}
            n_truth = sum(len(v) for v in gts.values())
            if n_truth == 0:
                continue
            mine = [d for d in dets.values() if d["model"] == model and d["class_id"] == cls]
            mine.sort(key=lambda d: (-float(np.float32(d["confidence"])), d["det_id"]))
            aps, tp50 = [], 0
            for t_pct in range(50, 100, 5):
                thr = t_pct / 100
                used = defaultdict(set)
                flags = []
                for d in mine:
                    box = (d["cx"] - d["w"] / 2, d["cy"] - d["h"] / 2, d["cx"] + d["w"] / 2, d["cy"] + d["h"] / 2)
                    best = None
                    for line_no, g in gts[d["image_id"]]:
                        if line_no in used[d["image_id"]]:
                            continue
                        v = _iou(box, g)
                        if v >= thr and (best is None or v > best[0] or (v == best[0] and line_no < best[1])):
                            best = (v, line_no)
                    if best:
                        used[d["image_id"]].add(best[1])
                    flags.append(best is not None)
                tp = np.cumsum(flags)
                prec = tp / np.arange(1, len(flags) + 1)
                rec = tp / n_truth
                ap = sum(max([p for p, r in zip(prec, rec) if r >= k / 100 - 1e-12] or [0.0]) for k in range(101)) / 101
                aps.append(ap)
                if t_pct == 50:
                    tp50 = int(tp[-1]) if len(tp) else 0
            n_det = len(mine)
            out[(model, cls)] = (
                n_truth, n_det, tp50 / n_det if n_det else None, tp50 / n_truth if n_det else None, aps[0], sum(aps) / 10
            )
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detection_metrics_match_plain_evaluation(spark, scale):
    want = plain_metrics(_tables(scale))
    got = {(r.model, r.class_id): r for r in jobs.detection_metrics(spark, data_dir(scale)).collect()}
    assert set(got) == set(want)
    for key, (n_truth, n_det, p50, r50, ap50, ap5095) in want.items():
        r = got[key]
        assert (r.n_truth, r.n_det) == (n_truth, n_det)
        for a, b in ((r.precision50, p50), (r.recall50, r50), (r.ap50, ap50), (r.ap50_95, ap5095)):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def test_training_batches_laws(spark):
    tables = data_dir("sf0.01")
    photos = spark.read.parquet(f"{tables}/photos.parquet")
    a = training_batches(photos, batch_size=4, epochs=3, seed=42).collect()
    b = training_batches(photos, batch_size=4, epochs=3, seed=42).collect()
    assert sorted(a) == sorted(b)
    listed = jobs.list_images(spark, tables).where("mode = 'masks'").groupBy("split").count().collect()
    n = {r.split: r["count"] for r in listed}
    readable = {r.image_id for r in jobs.decode_images(spark, tables).where("NOT is_error").collect()}
    masks = {r.image_id for r in jobs.list_images(spark, tables).where("mode = 'masks'").collect()}
    seen = defaultdict(list)
    sizes = defaultdict(int)
    for r in a:
        seen[(r.split, r.epoch)].append(r.image_id)
        sizes[(r.split, r.epoch, r.batch)] += 1
        assert 0 <= r.batch <= (n[r.split] + 3) // 4 - 1
    for (split, epoch), ids in seen.items():
        assert len(ids) == len(set(ids))
    assert {i for ids in seen.values() for i in ids} == readable & masks
    assert max(sizes.values()) <= 4
    assert {e for _, e in seen} == {1, 2, 3}
