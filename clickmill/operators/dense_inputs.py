"""Input validation and scaling for the point and image classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, forall, lit, size

from clickmill.functions.arrays import scale_array
from clickmill.functions.numeric import is_finite

# Points have two coordinates, which are scaled by 2 before being passed to the models.
POINT_WIDTH = 2
POINT_SCALE = 2

# Images have 28 x 28 pixels with values from 0 to 255 and belong to one of ten classes.
IMAGE_SIDE = 28
PIXEL_RANGE = 255
N_CLASSES = 10


def is_valid_point() -> Column:
    has_valid_features = (size("features") == POINT_WIDTH) & forall(
        "features", is_finite
    )
    return coalesce(
        has_valid_features & ((col("label") == 0) | (col("label") == 1)), lit(False)
    )


def prepare_valid_points(
    points: DataFrame, coordinate_type: str = "float"
) -> DataFrame:
    """Keep points with two finite coordinates and a 0 or 1 label, and scale the coordinates by ``POINT_SCALE``."""
    scaled = scale_array(col("features"), times=POINT_SCALE, to=coordinate_type)
    return points.where(is_valid_point()).withColumns(
        {"features": scaled, "label": col("label").try_cast("int")}
    )


def is_valid_image() -> Column:
    is_valid = (size("pixels") == IMAGE_SIDE**2) & col("label").between(
        0, N_CLASSES - 1
    )
    return coalesce(is_valid, lit(False))


def scale_images(images: DataFrame) -> DataFrame:
    """Scale ``pixels`` from 0..255 to 32-bit floats between 0 and 1."""
    return images.withColumn("pixels", scale_array(col("pixels"), over=PIXEL_RANGE))
