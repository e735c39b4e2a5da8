"""Segmentation jobs over ``visitor_geo`` (location documents, values as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import segment as seg
from strata.sources.tables import read_table


def _geo(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visitor_geo")


def assemble_features(spark: SparkSession, base: str, fields=("lat", "lon")) -> DataFrame:
    return seg.assemble_features(_geo(spark, base), list(fields))


def cluster_documents(spark: SparkSession, base: str, fields=("lat", "lon", "accuracy"), k: int = 10) -> DataFrame:
    return seg.cluster_documents(_geo(spark, base), list(fields), k).select("id", "cluster")


def segment_by_location(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """K-means on (lat, lon) with plain Euclidean distance in degrees; every document labelled."""
    return location_segmentation(spark, base, k)


def location_segmentation(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    out = seg.cluster_documents(_geo(spark, base), ["lat", "lon"], k, keep_fields=True)
    return out.select("id", "lat", "lon", "cluster")
