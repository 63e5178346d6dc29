"""Media planning: target image sizes and video frame sampling per manifest row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Image sides are multiples of this many pixels (the vision patch merge size).
IMAGE_FACTOR = 28
MIN_PIXELS = 4 * 28 * 28
MAX_PIXELS = 16384 * 28 * 28
MAX_ASPECT_RATIO = 200


def plan_image_sizes(manifest: DataFrame, height: str = "height", width: str = "width") -> DataFrame:
    """Target (height, width) per image: multiples of 28 within the pixel bounds.

    Images with an aspect ratio over 200 are rejected.  Sides round to the nearest
    multiple (halves to even), then scale down to fit the maximum pixel count or
    up to reach the minimum.  An image with an unknown side is not rejected, but its
    target is null.
    """
    h0, w0 = F.col(height).cast("double"), F.col(width).cast("double")
    f = IMAGE_FACTOR
    h = F.greatest(F.lit(f), F.bround(h0 / f, 0) * f)
    w = F.greatest(F.lit(f), F.bround(w0 / f, 0) * f)
    down = F.sqrt(h0 * w0 / MAX_PIXELS)
    up = F.sqrt(MIN_PIXELS / (h0 * w0))
    too_big = h * w > MAX_PIXELS
    too_small = h * w < MIN_PIXELS
    th = (
        F.when(too_big, F.floor(h0 / down / f) * f)
        .when(too_small, F.ceil(h0 * up / f) * f)
        .otherwise(h)
    )
    tw = (
        F.when(too_big, F.floor(w0 / down / f) * f)
        .when(too_small, F.ceil(w0 * up / f) * f)
        .otherwise(w)
    )
    rejected = F.greatest(h0, w0) / F.least(h0, w0) > MAX_ASPECT_RATIO
    sized = ~rejected & h0.isNotNull() & w0.isNotNull()
    return manifest.select(
        "*",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        F.when(sized, th.cast("int")).alias("target_height"),
        F.when(sized, tw.cast("int")).alias("target_width"),
    )


FRAMES_PER_SECOND = 2.0
MIN_FRAMES = 4
MAX_FRAMES = 768


def plan_video_frames(manifest: DataFrame, total: str = "total_frames", fps: str = "fps", sample_fps: float = FRAMES_PER_SECOND) -> DataFrame:
    """Evenly spaced frame indices per video: 2 per second, clamped to 4..768 and the total, even.

    Videos that cannot give at least 2 frames are left out.  Frame k of n is
    ``round(k * (total - 1) / (n - 1))`` with halves to even.
    """
    t = F.col(total).cast("double")
    n = t / F.col(fps) * sample_fps
    n = F.greatest(F.lit(float(MIN_FRAMES)), n)
    n = F.least(n, 2 * F.floor(F.least(F.lit(float(MAX_FRAMES)), t) / 2))
    n = F.least(n, t)
    n = (F.floor(n / 2) * 2).cast("int")
    planned = manifest.withColumn("_n", n).where((F.col("_n") >= 2) & (F.col("_n") <= F.col(total)))
    frames = planned.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("frame"))
    index = F.bround(F.col("frame") * (F.col(total) - 1).cast("double") / (F.col("_n") - 1), 0).cast("int")
    return frames.withColumn("frame_index", index).withColumn("frame", F.col("frame").cast("int")).drop("_n")


# Canvases (width, height) that a high-resolution image may be laid on.
IMAGE_CANVASES = [(336, 672), (672, 336), (672, 672), (1008, 336), (336, 1008)]


def plan_image_grids(manifest: DataFrame, canvases: list[tuple[int, int]] = IMAGE_CANVASES, height: str = "height", width: str = "width") -> DataFrame:
    """The canvas that keeps most of each image's pixels, then the one that wastes least.

    Adds ``grid_width`` and ``grid_height``; null for an image without a size.
    """
    h, w = F.col(height).cast("double"), F.col(width).cast("double")

    def fit(i: int, canvas_w: int, canvas_h: int):
        scale = F.least(F.lit(float(canvas_w)) / w, F.lit(float(canvas_h)) / h)
        used = F.least(F.floor(w * scale) * F.floor(h * scale), (w * h).cast("bigint"))
        return F.struct((-used).alias("kept"), (canvas_w * canvas_h - used).alias("wasted"), F.lit(i).alias("i"), F.lit(canvas_w).alias("w"), F.lit(canvas_h).alias("h"))

    best = F.array_min(F.array(*[fit(i, *canvas) for i, canvas in enumerate(canvases)]))
    planned = manifest.withColumn("_best", F.when(w.isNotNull() & h.isNotNull(), best))
    return planned.withColumns({"grid_width": F.col("_best.w"), "grid_height": F.col("_best.h")}).drop("_best")
