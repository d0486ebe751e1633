"""Object-store arrival notifications with object bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_notifications(objects: DataFrame) -> DataFrame:
    """Identical notifications delivered twice count once.

    Copies are equal in (bucket, object_key, version_id); one of each is kept. ``dropDuplicates``
    runs as a partial aggregate, so a hot key is combined map-side before the shuffle.
    """
    return objects.dropDuplicates(["bucket", "object_key", "version_id"])


def latest_objects(objects: DataFrame) -> DataFrame:
    """Only the newest version of each object key: latest ``event_time``, ties to the greatest
    ``version_id``. The key is ``object_key`` alone, so a key re-landed in another bucket
    replaces the older copy. Computed with ``max_by`` (a partial aggregate), not a window, so a key with
    many versions never lands whole in one task's sort buffer."""
    latest = (objects
              .groupBy("object_key")
              .agg(F.max_by(F.struct(*[F.col(c) for c in objects.columns]),
                            F.struct("event_time", "version_id")).alias("o")))
    return latest.select("o.*")
