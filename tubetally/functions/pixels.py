"""Per-image pixel routines, run inside Arrow tasks on uint8 numpy arrays.

Rasters are ``H x W x 3`` BGR (or ``H x W`` grey). Intermediate results are
saturated to 0..255 with round-half-even between steps, borders reflect
without repeating the edge pixel ("reflect-101"). These follow the usual
definitions of each filter; they are not bit-exact copies of any particular
vision library.
"""

from __future__ import annotations

import numpy as np

# Grey weights of B, G, R in 14-bit fixed point (0.114, 0.587, 0.299).
GREY_WEIGHTS_BGR = (1868, 9617, 4899)

# Binomial smoothing kernels for 3- and 5-tap Gaussian blur.
GAUSS3 = np.array([1.0, 2.0, 1.0]) / 4.0
GAUSS5 = np.array([1.0, 4.0, 6.0, 4.0, 1.0]) / 16.0


def saturate(values: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(values), 0, 255).astype(np.uint8)


def to_grey(bgr: np.ndarray) -> np.ndarray:
    b, g, r = (bgr[..., i].astype(np.int32) for i in range(3))
    wb, wg, wr = GREY_WEIGHTS_BGR
    return ((b * wb + g * wg + r * wr + 8192) >> 14).astype(np.uint8)


def scale_abs(values: np.ndarray, alpha: float = 1.0, beta: float = 0.0) -> np.ndarray:
    """``saturate(|alpha * v + beta|)``."""
    return saturate(np.abs(values.astype(np.float64) * alpha + beta))


def _pad101(img: np.ndarray, top: int, bottom: int, left: int, right: int) -> np.ndarray:
    mode = "reflect" if min(img.shape) > 1 else "edge"
    return np.pad(img, ((top, bottom), (left, right)), mode=mode)


def _pad_axis(img: np.ndarray, r: int, axis: int) -> np.ndarray:
    pads = [(0, 0), (0, 0)]
    pads[axis] = (r, r)
    return np.pad(img, pads, mode="reflect" if img.shape[axis] > 1 else "edge")


def correlate_separable(img: np.ndarray, kx: np.ndarray, ky: np.ndarray) -> np.ndarray:
    """Separable correlation in float64 with reflect-101 borders."""
    src = img.astype(np.float64)
    rx, ry = len(kx) // 2, len(ky) // 2
    padded = _pad_axis(src, rx, 1)
    tmp = sum(k * padded[:, i : i + src.shape[1]] for i, k in enumerate(kx))
    padded = _pad_axis(tmp, ry, 0)
    return sum(k * padded[i : i + src.shape[0], :] for i, k in enumerate(ky))


def gaussian_blur(img: np.ndarray, size: int) -> np.ndarray:
    kernel = GAUSS3 if size == 3 else GAUSS5
    return saturate(correlate_separable(img, kernel, kernel))


def sobel(img: np.ndarray, dx: int, dy: int) -> np.ndarray:
    deriv = np.array([-1.0, 0.0, 1.0])
    smooth = np.array([1.0, 2.0, 1.0])
    return correlate_separable(img, deriv if dx else smooth, deriv if dy else smooth)


def dilate(img: np.ndarray, size: int, anchor: int | None = None) -> np.ndarray:
    """Maximum over a ``size x size`` window whose anchor sits at ``anchor``
    (default ``size // 2``); pixels outside the image are ignored."""
    a = size // 2 if anchor is None else anchor
    h, w = img.shape
    out = np.zeros_like(img)
    for dy in range(size):
        for dx in range(size):
            oy, ox = dy - a, dx - a
            src = img[max(oy, 0) : h + min(oy, 0), max(ox, 0) : w + min(ox, 0)]
            dst = out[max(-oy, 0) : h + min(-oy, 0), max(-ox, 0) : w + min(-ox, 0)]
            np.maximum(dst, src, out=dst)
    return out


def clahe(grey: np.ndarray, clip_limit: float = 2.0, tiles: int = 8) -> np.ndarray:
    """Contrast-limited adaptive histogram equalisation on a uint8 image.

    The image is split into ``tiles x tiles`` tiles (extended by reflection
    when the size does not divide), each tile's histogram is clipped at
    ``clip_limit * tile_area / 256`` with the excess spread over all bins,
    and each pixel blends the equalisation maps of its four nearest tiles.
    """
    h, w = grey.shape
    if h % tiles == 0 and w % tiles == 0:
        ext = grey
    else:
        ext = _pad101(grey, 0, tiles - h % tiles, 0, tiles - w % tiles)
    th, tw = ext.shape[0] // tiles, ext.shape[1] // tiles
    area = th * tw
    limit = max(int(clip_limit * area / 256), 1) if clip_limit > 0 else 0
    scale = 255.0 / area
    luts = np.empty((tiles, tiles, 256), dtype=np.float64)
    for ty in range(tiles):
        for tx in range(tiles):
            tile = ext[ty * th : (ty + 1) * th, tx * tw : (tx + 1) * tw]
            hist = np.bincount(tile.ravel(), minlength=256).astype(np.int64)
            if limit > 0:
                excess = int(np.maximum(hist - limit, 0).sum())
                hist = np.minimum(hist, limit)
                hist += excess // 256
                residual = excess % 256
                if residual:
                    step = max(256 // residual, 1)
                    idx = np.arange(0, 256, step)[:residual]
                    hist[idx] += 1
            luts[ty, tx] = np.clip(np.rint(np.cumsum(hist) * scale), 0, 255)
    xs = np.arange(w) / tw - 0.5
    ys = np.arange(h) / th - 0.5
    x1 = np.floor(xs).astype(int)
    y1 = np.floor(ys).astype(int)
    xa = xs - x1
    ya = ys - y1
    x2 = np.minimum(x1 + 1, tiles - 1)
    y2 = np.minimum(y1 + 1, tiles - 1)
    x1 = np.maximum(x1, 0)
    y1 = np.maximum(y1, 0)
    v = grey.astype(np.intp)
    yy1, yy2 = y1[:, None], y2[:, None]
    xx1, xx2 = x1[None, :], x2[None, :]
    top = luts[yy1, xx1, v] * (1 - xa)[None, :] + luts[yy1, xx2, v] * xa[None, :]
    bottom = luts[yy2, xx1, v] * (1 - xa)[None, :] + luts[yy2, xx2, v] * xa[None, :]
    return saturate(top * (1 - ya)[:, None] + bottom * ya[:, None])


def edge_map(bgr: np.ndarray) -> np.ndarray:
    """The enhancement chain: grey, ``1.2 v + 10``, CLAHE (2.0, 8x8), 3x3 blur,
    unsharp ``1.2 g - 0.2 blur5(g)``, mean of absolute Sobel x and y, 2x2
    dilation looking up and left."""
    grey = to_grey(bgr)
    stretched = scale_abs(grey, 1.2, 10)
    equalised = clahe(stretched, 2.0, 8)
    g = gaussian_blur(equalised, 3)
    sharp = saturate(g.astype(np.float64) * 1.2 - gaussian_blur(g, 5).astype(np.float64) * 0.2)
    gx = scale_abs(sobel(sharp, 1, 0))
    gy = scale_abs(sobel(sharp, 0, 1))
    combined = saturate(gx.astype(np.float64) * 0.5 + gy.astype(np.float64) * 0.5)
    return dilate(combined, 2, anchor=1)


def overlay_edges(bgr: np.ndarray, edges: np.ndarray, white: int = 120, lower: int = 100) -> np.ndarray:
    """Paint strong edges black on the original, with a ring of grey edge values.

    Strong means ``edge > max(white, lower)``. The 3x3 dilation of the strong
    mask forms the ring, which takes the grey edge value; other pixels keep
    the original colour.
    """
    if edges.shape != bgr.shape[:2]:
        edges = resize_nearest(edges, bgr.shape[0], bgr.shape[1])
    strong = edges > max(white, lower)
    ring = dilate(strong.astype(np.uint8), 3) > 0
    out = bgr.copy()
    grey3 = np.repeat(edges[:, :, None], 3, axis=2)
    out[ring] = grey3[ring]
    out[strong] = 0
    return out


def resize_nearest(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Nearest neighbour: output (v, u) takes source (floor(v H / out_h), floor(u W / out_w))."""
    h, w = img.shape[:2]
    rows = np.minimum((np.arange(out_h) * h) // out_h, h - 1)
    cols = np.minimum((np.arange(out_w) * w) // out_w, w - 1)
    return img[rows[:, None], cols[None, :]]


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resample with half-pixel centres, positions clamped to the image.

    Separable: columns are interpolated first, then rows (float64 result).
    """
    h, w = img.shape[:2]

    def axis(n_out, n_in):
        pos = np.clip((np.arange(n_out) + 0.5) * n_in / n_out - 0.5, 0, n_in - 1)
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, pos - lo

    y0, y1, fy = axis(out_h, h)
    x0, x1, fx = axis(out_w, w)
    src = img.astype(np.float64)
    if src.ndim == 2:
        src = src[:, :, None]
    fx3 = fx[None, :, None]
    cols = src[:, x0] * (1 - fx3) + src[:, x1] * fx3
    fy3 = fy[:, None, None]
    out = cols[y0] * (1 - fy3) + cols[y1] * fy3
    return out if img.ndim == 3 else out[:, :, 0]


def bgr_to_lab(bgr: np.ndarray) -> np.ndarray:
    """8-bit CIE L*a*b* (D65): L scaled to 0..255, a and b offset by 128."""
    rgb = bgr[..., ::-1].astype(np.float64) / 255.0
    lin = np.where(rgb <= 0.04045, rgb / 12.92, ((rgb + 0.055) / 1.055) ** 2.4)
    m = np.array([[0.412453, 0.357580, 0.180423], [0.212671, 0.715160, 0.072169], [0.019334, 0.119193, 0.950227]])
    xyz = lin @ m.T
    xyz = xyz / np.array([0.950456, 1.0, 1.088754])
    f = np.where(xyz > 0.008856, np.cbrt(xyz), 7.787 * xyz + 16.0 / 116.0)
    lum = np.where(xyz[..., 1] > 0.008856, 116.0 * f[..., 1] - 16.0, 903.3 * xyz[..., 1])
    a = 500.0 * (f[..., 0] - f[..., 1])
    b = 200.0 * (f[..., 1] - f[..., 2])
    return np.stack([saturate(lum * 255.0 / 100.0), saturate(a + 128.0), saturate(b + 128.0)], axis=-1)


def lab_to_bgr(lab: np.ndarray) -> np.ndarray:
    lum = lab[..., 0].astype(np.float64) * 100.0 / 255.0
    a = lab[..., 1].astype(np.float64) - 128.0
    b = lab[..., 2].astype(np.float64) - 128.0
    fy = (lum + 16.0) / 116.0
    fx = fy + a / 500.0
    fz = fy - b / 200.0

    def inv(t):
        return np.where(t > 0.206893, t**3, (t - 16.0 / 116.0) / 7.787)

    xyz = np.stack([inv(fx) * 0.950456, inv(fy), inv(fz) * 1.088754], axis=-1)
    m_inv = np.array([[3.240479, -1.53715, -0.498535], [-0.969256, 1.875991, 0.041556], [0.055648, -0.204043, 1.057311]])
    lin = np.clip(xyz @ m_inv.T, 0, 1)
    rgb = np.where(lin <= 0.0031308, lin * 12.92, 1.055 * lin ** (1 / 2.4) - 0.055)
    return saturate(rgb[..., ::-1] * 255.0)


def balance_brightness(bgr: np.ndarray, clip_limit: float = 2.0, tiles: int = 8) -> np.ndarray:
    """CLAHE on the lightness channel of L*a*b*, colour kept."""
    lab = bgr_to_lab(bgr)
    lab[..., 0] = clahe(lab[..., 0], clip_limit, tiles)
    return lab_to_bgr(lab)


def draw_box(img: np.ndarray, x1: int, y1: int, x2: int, y2: int, color=(0, 255, 0), thickness: int = 2) -> None:
    """Draw a rectangle outline in place, ``thickness`` pixels wide, clipped to the image."""
    h, w = img.shape[:2]
    lo, hi = -(thickness // 2), (thickness - 1) // 2 + (thickness % 2 == 0)
    for t in range(lo, hi):
        for (ya, yb, xa, xb) in (
            (y1 + t, y1 + t + 1, x1 + lo, x2 + hi),
            (y2 + t, y2 + t + 1, x1 + lo, x2 + hi),
            (y1 + lo, y2 + hi, x1 + t, x1 + t + 1),
            (y1 + lo, y2 + hi, x2 + t, x2 + t + 1),
        ):
            ya, yb = max(ya, 0), min(yb, h)
            xa, xb = max(xa, 0), min(xb, w)
            if ya < yb and xa < xb:
                img[ya:yb, xa:xb] = color
