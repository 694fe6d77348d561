"""Tables and files that a job keeps between its steps, in the cluster's shared folder.

Every executor must be able to read what another one wrote, also after an
executor is lost, so intermediate results go to the folder that the session
names in ``spark.checkpoint.dir`` and never to a machine's own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts at a time; a few hundred megabytes for packets with their state.
PART_ROWS = 250_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine (``local`` master) that names none gets a fresh
    temporary folder; on a cluster a missing setting is an error, as a
    machine's own folder would lose data there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="duelframe-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage, lets several readers share one computation, and tells
    Spark the table's real size, from which it chooses its joins.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_for(df: DataFrame) -> int:
    """Into how many parts to split a table: the session's shuffle partitions, or more if these got over PART_ROWS rows each.

    Counts the rows, so ``df`` should be cheap to read again.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // PART_ROWS))


def stored_by(df: DataFrame, key: str, order: str, path: str | None = None, parts: int | None = None) -> DataFrame:
    """``df`` written once as a table split by ``key`` and sorted by ``order``, and read back.

    Spark remembers how the table is split, so windows, groups and joins by
    ``key`` on the returned table shuffle nothing. Each value of ``key`` lies
    whole in one of ``parts`` files, by default as many as the session has
    shuffle partitions.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"split_{uuid.uuid4().hex}"
    split = df.repartition(parts, key).sortWithinPartitions(key, order)
    split.write.bucketBy(parts, key).sortBy(key, order).option("path", path or fresh_folder(spark, "split")).saveAsTable(name)
    return spark.table(name)
