"""Image-table jobs: decode, enhance, overlay, rebalance, resize, crop, annotate.

Each job maps an image table to an image table in one pass over Arrow
batches. A raster is ``height, width, channels, data`` with ``data`` holding
top-down rows of B, G, R bytes (one byte per pixel for grey rasters). A row
that cannot be processed gets ``is_error`` and never fails the task.
Rasters are produced and consumed inside tasks; jobs join on ids before
loading pixels, so raster rows are not shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubetally.functions.captions import draw_caption
from tubetally.functions import pixels as px
from tubetally.functions.arrow import map_rows, spread
from tubetally.functions.codecs import default_codec
from tubetally.sources.images import has_image_extension

DECODED_SCHEMA = (
    "image_id long, path string, height int, width int, channels int, data binary, is_error boolean"
)
RASTER_SCHEMA = "image_id long, height int, width int, channels int, data binary"


def to_array(row: dict, codec=None) -> np.ndarray | None:
    """The image of a row as an ``H x W x C`` (or ``H x W``) uint8 array.

    Raster rows (``height, width, channels, data``) are reshaped; photo rows
    (``content``) are decoded with ``codec`` in the same pass, so an image job
    run directly on photos crosses into Python once.
    """
    if "data" not in row and "content" in row:
        return (codec or default_codec()).decode(row["content"])
    if row.get("data") is None or row.get("height") is None:
        return None
    h, w, c = row["height"], row["width"], row.get("channels") or 3
    arr = np.frombuffer(row["data"], dtype=np.uint8)
    return arr.reshape(h, w, c) if c > 1 else arr.reshape(h, w)


def raster_fields(arr: np.ndarray) -> dict:
    channels = 1 if arr.ndim == 2 else arr.shape[2]
    return {
        "height": int(arr.shape[0]),
        "width": int(arr.shape[1]),
        "channels": int(channels),
        "data": np.ascontiguousarray(arr).tobytes(),
    }


def decode_images(photos: DataFrame, codec=None) -> DataFrame:
    """Decode image files (by extension, ignoring case) into rasters.

    Unreadable bodies keep their row with null raster fields and ``is_error``.
    """
    codec = codec or default_codec()
    images = spread(photos.where(has_image_extension(F.col("path"))).select("image_id", "path", "content"))

    def per_row(row):
        arr = codec.decode(row["content"])
        if arr is None:
            yield {"image_id": row["image_id"], "path": row["path"], "is_error": True}
        else:
            yield {"image_id": row["image_id"], "path": row["path"], "is_error": False, **raster_fields(arr)}

    return map_rows(images, per_row, DECODED_SCHEMA)


def decode_errors(decoded: DataFrame) -> DataFrame:
    """Quarantine: image files that did not decode."""
    return decoded.where(F.col("is_error")).select("image_id", "path")


def image_files(photos: DataFrame) -> DataFrame:
    """``image_id, content`` of image files (by extension), spread over the cores
    when the input is small; image jobs accept these rows and decode them inline."""
    return spread(photos.where(has_image_extension(F.col("path"))).select("image_id", "content"))


def decoded_rasters(photos: DataFrame, codec=None) -> DataFrame:
    """Readable images only, as ``image_id`` plus raster fields."""
    return decode_images(photos, codec).where(~F.col("is_error")).select(
        "image_id", "height", "width", "channels", "data"
    )


def _map_raster(rasters: DataFrame, fn, schema: str = RASTER_SCHEMA, keep=("image_id",), codec=None) -> DataFrame:
    def per_row(row):
        arr = to_array(row, codec)
        if arr is None:
            return
        out = fn(arr, row)
        if out is None:
            return
        result = {k: row[k] for k in keep}
        result.update(out if isinstance(out, dict) else raster_fields(out))
        yield result

    return map_rows(rasters, per_row, schema)


def encode_images(rasters: DataFrame, codec=None) -> DataFrame:
    """Encode rasters to image bytes with ``codec`` (BMP by default)."""
    codec = codec or default_codec()
    return _map_raster(
        rasters,
        lambda arr, row: {"format": codec.name, "content": codec.encode(arr)},
        "image_id long, format string, content binary",
    )


def enhance_images(rasters: DataFrame) -> DataFrame:
    """The grey edge map of each image (see :func:`tubetally.functions.pixels.edge_map`)."""
    return _map_raster(rasters, lambda arr, row: px.edge_map(arr))


def overlay_edges(rasters: DataFrame, white: int = 120, lower: int = 100) -> DataFrame:
    """Strong edges painted black on the original with a grey ring around them."""
    return _map_raster(rasters, lambda arr, row: px.overlay_edges(arr, px.edge_map(arr), white, lower))


def balance_brightness(rasters: DataFrame, clip_limit: float = 2.0, tiles: int = 8) -> DataFrame:
    """Local histogram equalisation of lightness in L*a*b*, colours kept."""
    return _map_raster(rasters, lambda arr, row: px.balance_brightness(arr, clip_limit, tiles))


def tensor_of(arr: np.ndarray, size: int, order: str) -> np.ndarray:
    """The resized image scaled to [0, 1].

    A resized 8-bit image has whole grey levels again, so a tensor holds at most
    256 different values, which a table stores in a byte or less each.
    """
    resized = px.saturate(px.resize_bilinear(arr, size, size))
    if order == "rgb":
        resized = resized[:, :, ::-1]
    return (resized / 255.0).astype(np.float32)


def prepare_tensors(rasters: DataFrame, size: int = 256, order: str = "bgr") -> DataFrame:
    """Bilinear resize to ``size x size``, channel order ``bgr`` or ``rgb``, scaled to [0, 1]."""
    if order not in ("bgr", "rgb"):
        raise ValueError("order must be 'bgr' or 'rgb'")
    return _map_raster(
        rasters,
        lambda arr, row: {"tensor": tensor_of(arr, size, order).ravel()},
        "image_id long, tensor array<float>",
    )


def crop_images(rasters_with_roi: DataFrame) -> DataFrame:
    """Cut rows ``y1 .. y2-1`` and columns ``x1 .. x2-1`` (half-open) of each image.

    Input: raster fields plus ``x1, y1, x2, y2``; rows with a null ROI are skipped.
    """

    def crop(arr, row):
        if row.get("x1") is None:
            return None
        return arr[row["y1"] : row["y2"], row["x1"] : row["x2"]]

    return _map_raster(rasters_with_roi.where(F.col("x1").isNotNull()), crop, "image_id long, height int, width int, data binary")


def crop_photos(photos_with_roi: DataFrame, codec=None) -> DataFrame:
    """Decode each photo and cut it to its ROI (``x1, y1, x2, y2``, half-open) in one pass."""
    codec = codec or default_codec()

    def per_row(row):
        arr = codec.decode(row["content"])
        if arr is None or row.get("x1") is None:
            return
        yield {"image_id": row["image_id"], **raster_fields(arr[row["y1"] : row["y2"], row["x1"] : row["x2"]])}

    return map_rows(
        photos_with_roi.select("image_id", "content", "x1", "y1", "x2", "y2"),
        per_row,
        "image_id long, height int, width int, data binary",
    )


def annotate_images(photos_with_boxes: DataFrame, codec=None, reply_codec=None, caption: str = "caption_count") -> DataFrame:
    """Draw each image's boxes as green 2-pixel rectangles with their captions and encode the result.

    Input: ``image_id, content`` plus ``boxes array<struct<n, x1, y1, x2, y2,
    caption...>>`` (null or empty for images without boxes); decoding, drawing
    and encoding happen in one pass. Output carries the number of boxes drawn,
    the captions in drawing order and the encoded image.
    """
    codec = codec or default_codec()
    reply_codec = reply_codec or default_codec()

    def per_row(row):
        arr = codec.decode(row["content"])
        if arr is None:
            return
        out = arr.copy()
        boxes = sorted(row.get("boxes") or [], key=lambda b: b["n"])
        for b in boxes:
            px.draw_box(out, b["x1"], b["y1"], b["x2"], b["y2"], (0, 255, 0), 2)
            draw_caption(out, b.get(caption) or "", b["x1"], b["y1"] - 10)
        yield {
            "image_id": row["image_id"],
            "n_boxes": len(boxes),
            "captions": [b.get(caption) for b in boxes],
            "format": reply_codec.name,
            "content": reply_codec.encode(out),
        }

    return map_rows(
        photos_with_boxes.select("image_id", "content", "boxes"),
        per_row,
        "image_id long, n_boxes int, captions array<string>, format string, content binary",
    )
