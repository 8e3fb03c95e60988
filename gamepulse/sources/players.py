"""The player table stored by id, for reports that join logs to it every day."""

from __future__ import annotations

from gamepulse.sources.tables import Tables


def players_by_id(t: Tables, name: str, buckets: int) -> Tables:
    """Store the players as catalog table ``name`` in buckets of ids, and read them from there.

    Joins on the player id then send only log rows over the network.  Take at
    least as many ``buckets`` as the session has shuffle partitions, or Spark
    deals both sides out anew.  Payments join on the app as well; there Spark uses
    the buckets if ``spark.sql.requireAllClusterKeysForCoPartition`` is off.  A
    table of that name must not exist yet.
    """
    players = t.player.repartition(buckets, "id")  # one file for each bucket
    players.write.bucketBy(buckets, "id").sortBy("id").saveAsTable(name)
    return t.with_overrides(player=t.spark.table(name))
