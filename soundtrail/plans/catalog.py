"""Catalog jobs: the validated song catalog and its conflict report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundtrail.operators.catalog import catalog_conflicts, clean_catalog
from soundtrail.sources.tables import read_songs

# Clean catalog on DuckDB: ids whose rows are all identical (DISTINCT treats
# nulls as equal), one row each.
CLEAN_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT id, length, name, author FROM songs),
k AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT d.id, d.length, d.name, d.author FROM d JOIN k USING (id)
"""

# Ids with more than one distinct row, with distinct and total row counts.
CATALOG_CONFLICTS_SQL = """
WITH d AS (SELECT id, length, name, author, count(*) AS n FROM songs GROUP BY ALL)
SELECT id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS copies
FROM d GROUP BY id HAVING count(*) > 1
"""


def validated_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per song id whose catalog rows all agree."""
    return clean_catalog(read_songs(spark, tables_dir))


def conflicting_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids with disagreeing rows: id, versions, copies."""
    return catalog_conflicts(read_songs(spark, tables_dir))
