"""Shared distributed building blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without pulling all
    rows through one task. With an empty ``order`` the rows are numbered as they lie,
    without a shuffle.

    The rows are range-partitioned and sorted by ``order``; each row's index
    inside its partition comes from ``monotonically_increasing_id`` (the
    partition number sits in its upper bits); a per-partition count, one row
    per partition, gives each partition's offset. The sorted rows, with
    their partition number and index, are written once under the shared
    checkpoint folder first, so the counts and the rows come from the same
    partitioning even if a task is recomputed."""
    staged = materialize((df.orderBy(*order) if order else df)
                         .withColumn("_pos_pid", F.spark_partition_id())
                         .withColumn("_pos_mid", F.monotonically_increasing_id()), "positions")
    counts = staged.groupBy("_pos_pid").agg(F.count(F.lit(1)).alias("_pos_n"))
    # One row per partition: a global window here is bounded by the number
    # of partitions, not by the data.
    offsets = counts.select(
        "_pos_pid",
        (F.sum("_pos_n").over(Window.orderBy("_pos_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_pos_off"))
    local = F.col("_pos_mid") - F.shiftleft(F.col("_pos_pid").cast("long"), 33)
    return (staged.join(F.broadcast(offsets), "_pos_pid")
            .withColumn(name, F.coalesce(F.col("_pos_off"), F.lit(0)) + local + F.lit(1))
            .drop("_pos_pid", "_pos_mid", "_pos_off"))


def with_place(df: DataFrame, group: str, order: list[Column], columns: tuple[str, ...], name: str) -> DataFrame:
    """``group``, ``columns`` and each row's 1-based place ``name`` in its group, in ``order`` (which must be total).

    The rows are range-partitioned, so a large group is spread over slices, and written once. Places
    follow from where each group begins in each slice, which takes no second shuffle of the rows."""
    slices = materialize(df.orderBy(group, *order).selectExpr(group, *columns).withColumns(
        {"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "slices")
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (slices.groupBy(group, "_slice").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"))
    place = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return (slices.join(materialize(begins, "group-begins"), [group, "_slice"]).withColumn(name, place.cast("int"))
            .drop("_slice", "_at", "_first", "_before"))


def with_running(df: DataFrame, by: list[str], order: list[Column], position: str = "position",
                 sums: dict[str, Column] | None = None, maxima: dict[str, Column] | None = None) -> DataFrame:
    """Add each row's 1-based ``position`` in its group ``by`` and the running
    ``sums`` and ``maxima`` up to and including it, in ``order`` (which must be total).

    A window by group would put a group that holds half of all rows in one
    task. Here the rows are range-partitioned by group and order, so a large
    group is spread over slices; every slice is totalled on its own, and what
    a group came to in earlier slices is added. Only the first group of a
    slice can have begun before it, so there is at most one such opening
    total per slice and the broadcast is bounded by the number of partitions.
    The slices are written once under the checkpoint folder first, so totals
    and rows come from the same slicing even if a task is recomputed. NULL is
    a group of its own."""
    wanted = [(name, c, F.sum) for name, c in (sums or {}).items()]
    wanted += [(name, c, F.max) for name, c in (maxima or {}).items()]
    held = [(f"_held_{i}", *w) for i, w in enumerate(wanted)]
    slices = materialize(df.withColumns({h: c for h, _, c, _ in held}).orderBy(*by, *order)
                         .withColumn("_slice", F.spark_partition_id()), "slices")
    totals = slices.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_rows"), *[f(h).alias(h) for h, _, _, f in held])
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = (totals.select(F.col("_slice").alias("_at"), F.struct(*by).alias("_group"),
                             F.sum("_rows").over(earlier).alias("_before"),
                             *[f(h).over(earlier).alias(f"_before{h}") for h, _, _, f in held])
               .where("_before IS NOT NULL"))
    so_far = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = slices.select("*", F.row_number().over(so_far).alias("_row"),
                          *[f(h).over(so_far).alias(f"_to{h}") for h, _, _, f in held])
    joined = local.join(F.broadcast(opening), (F.col("_slice") == F.col("_at"))
                        & F.struct(*by).eqNullSafe(F.col("_group")), "left")

    def carried(h: str, function) -> Column:
        before, here = F.col(f"_before{h}"), F.col(f"_to{h}")
        return F.greatest(before, here) if function is F.max else F.coalesce(before + here, before, here)

    return joined.select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_row")).alias(position),
                         *[carried(h, f).alias(name) for h, name, _, f in held])


def fan_out_join(big: DataFrame, small: DataFrame, key: str, salt_from: str) -> DataFrame:
    """Inner equi-join on a low-cardinality ``key`` whose output is a product
    per key (every request of a category meets every candidate of it).

    A plain join would put each key, with all its rows, in a single task. So
    the big side is spread over as many salts as there are shuffle partitions,
    by a hash of ``salt_from``, and the small side is repeated for each. The inputs are small beside
    the product, so the number of tasks is fixed and doesn't follow their size."""
    salts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (salted_big.repartition(salts, key, "_salt").hint("merge")
            .join(salted_small.repartition(salts, key, "_salt"), [key, "_salt"]).drop("_salt"))


PART = 4096


def join_first(takers: DataFrame, rows: DataFrame, group: str, place: str, upto: str) -> DataFrame:
    """Every taker with the rows of its ``group`` whose ``place`` (from 1) is at most the taker's ``upto``.

    The result can be far larger than both inputs, so it is never shuffled: rows lie in parts of
    ``PART`` places, each taker is sent once to every part it needs, and a large group is spread
    over the tasks. Takers are not broadcast, as they grow with the parts."""
    tasks, keys = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), [group, "_part"]
    sent = takers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col(upto) - 1) / PART).cast("int"))))
    parts = rows.withColumn("_part", F.floor((F.col(place) - 1) / PART).cast("int"))
    return (sent.repartition(tasks, *keys).hint("merge").join(parts.repartition(tasks, *keys), keys)
            .where(F.col(place) <= F.col(upto)).drop("_part"))


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to
    Python workers, so executors need not have this package installed.
    Functions shipped this way use only numpy, pandas and the standard
    library."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint root and return it read back: computed once for plans that
    read it several times, and a lineage cut, so a lost executor re-reads
    the table instead of recomputing from the scans."""
    from seamline.session import new_work_dir

    path = new_work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
