"""Near-duplicate vectors from sorted projection passes.

A pass gives each vector a key of random one-bit projections and orders the
vectors of a label by it, so that near ones mostly stand close together. Each
vector is compared with a bounded window before it. Other passes use other
projections, and the links that all passes verify are joined into groups.

Once the groups are known, the vectors of each are compared with one another,
which counts every link, those that no window held included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.near_duplicates import connected_components
from cartlens.session import work_root

WINDOW = 1024  # vectors before each one that it is compared with
MISSED = 0.001  # chance, at most, that no pass brings two vectors at the threshold into one window
KEY_BITS = 62
BLOCK_ROWS = 4096  # vectors of one group that a task compares at a time


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1, in double precision; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, initial=0, keepdims=True)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def passes_needed(rows: int, least: float) -> int:
    """Passes after which a pair at cosine ``least`` among ``rows`` vectors is
    missed with a chance of ``MISSED``. The pair must agree in as many bits as it
    takes to leave a window's worth of vectors."""
    bits = 1 + max(0.0, math.log2(max(rows, 1) / WINDOW))
    together = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - together)) if together < 1 else 1


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first one it is connected with by the links a-b."""
    first = np.arange(n)
    while True:
        least, new = np.minimum(first[a], first[b]), first.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def near_vector_groups(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", within: str = "label", least: float = 0.98) -> DataFrame:
    """``key``, n_links, component_id and kept for each row of ``vectors``.

    Two vectors are linked if their ``within`` values are equal and their cosine
    is ``least`` or more. n_links counts the other vectors linked with a row,
    repeated ones each time; component_id is the smallest key it is linked with,
    through others too, and ``kept`` marks the row that has this key.

    Rows with a NULL key, ``within`` value or vector, and vectors that are zero
    or hold a NULL or non-finite number, are linked with nothing and kept.
    Shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    work_root(spark)
    given = F.col(vector)
    sound = F.forall(given, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & F.exists(given, lambda x: x != 0)
    usable = F.col(key).isNotNull() & F.col(within).isNotNull() & sound
    twin = F.when(usable, F.struct(F.xxhash64(within, vector).alias("a"), F.xxhash64(F.lit(1), within, vector).alias("b")))
    rows = vectors.select(F.col(key).alias("id"), F.col(within).alias("label"), given.alias("v"), twin.alias("twin"))
    # Equal vectors of a label are one from here on; the smallest key stands for them.
    classes = rows.where("twin is not null").groupBy("twin").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")).checkpoint()
    width = classes.agg(F.max(F.size("v"))).first()[0] or 1
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, least)
    kind = rows.schema["id"].dataType.simpleString()

    @F.arrow_udf("array<long>")
    def sort_keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planes = np.random.default_rng(11).standard_normal((width, passes * KEY_BITS))
        for column in columns:
            bits = (unit_rows(column, width) @ planes > 0).reshape(-1, KEY_BITS)
            found = bits @ (1 << np.arange(KEY_BITS - 1, -1, -1))
            yield pa.ListArray.from_arrays(np.arange(0, len(found) + 1, passes, dtype=np.int32), found)

    def link_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, len(batch), WINDOW):
                own = pa.table(batch.slice(at, WINDOW).columns, batch.schema.names)
                held = pa.concat_tables([before, own]) if before else own
                old, run = len(held) - len(own), held.select(["pass", "label"]).combine_chunks()
                x = unit_rows(held["v"].combine_chunks(), width)
                same = np.ones((len(own), len(held)), bool)
                for name in run.column_names:
                    code = run[name].combine_chunks().dictionary_encode().indices.to_numpy()
                    same &= code[old:, None] == code
                a, b = np.nonzero(same & (x[old:] @ x.T >= least))
                first = joined(len(held), a + old, b)
                moved = np.flatnonzero(first != np.arange(len(held)))
                ids = held["id"].combine_chunks()
                yield pa.record_batch({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(first[moved]))})
                before = held.slice(max(0, len(held) - WINDOW))

    order = ["pass", "label", "key", "id"]
    sorted_rows = classes.select("id", "label", "v", F.posexplode(sort_keys("v")).alias("pass", "key")).repartitionByRange(*order).sortWithinPartitions(*order)
    groups = connected_components(sorted_rows.select("pass", "label", "id", "v").mapInArrow(link_windows, f"a {kind}, b {kind}")).checkpoint()

    # The blocks of a large group meet two at a time.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(classes.select(F.col("id").alias("node"), "v", "copies"), "node")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "own", F.col("node").alias("id"), "v", "copies")

    def count_links(group: pa.Table) -> pa.Table:
        x, n, block = unit_rows(group["v"].combine_chunks(), width), group["copies"].to_numpy(), group["own"].to_numpy()
        apart = group["one"][0].as_py() != group["other"][0].as_py()
        links = np.empty(len(x), np.int64)
        for part in np.array_split(np.arange(len(x)), len(x) // WINDOW + 1):
            near = x[part] @ x.T >= least
            if apart:
                near &= block[part][:, None] != block
            else:
                near[np.arange(len(part)), part] = True
            links[part] = near @ n
        return pa.table({"id": group["id"], "links": links})

    counted = met.groupBy("component", "one", "other").applyInArrow(count_links, f"id {kind}, links long").groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.select("twin", "id", "copies").join(groups.select(F.col("node").alias("id"), "component"), "id", "left").join(counted, "id", "left").select(
        "twin", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.select("id", "twin").join(known, "twin", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
