"""Hard negatives for contrastive training.

The positives of an anchor are the rows of its own label that score highest
with it, by the inner product of whole-number vectors. A positive's hard
negatives are the best rows of other labels that score somewhat less than it
does, so that near misses are found and rows with a wrong label mostly aren't.

Anchors are cut into strips and all rows into lanes. Each strip meets each lane
once, as one matrix product by Strassen's recursion over 64-bit integers. A
meeting keeps a short list of best rows for each anchor (then for each positive,
whose score sets the window), and such lists merge into one by keeping the best
again. No other pair of rows leaves its task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ranking import top_k_per_group
from cartlens.session import work_root

SCALE = 256  # a vector's component x becomes floor(SCALE * x)
STRIP_ROWS = 8192  # anchors in a strip, in expectation
LANE_ROWS = 32_768  # rows in a lane, in expectation and at most
LEAF = 16  # matrices with a side under twice this are not halved
CELLS = 4_000_000  # scores held at once
NONE = np.iinfo(np.int64).min  # in place of a score: this row doesn't count


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven products of their halves;
    odd sides are padded with zeros. Sums on the way may pass 64 bits and wrap
    around, which leaves the product exact if it fits itself."""
    rows, columns = len(a), b.shape[1]
    if min(*a.shape, columns) < 2 * LEAF:
        return a @ b
    m, k, n = (-(-side // 2) for side in (*a.shape, columns))
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tile(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    a, b = anchors["v"].combine_chunks(), rows["v"].combine_chunks()
    width = max(pc.max(pc.list_value_length(v)).as_py() for v in (a, b))
    a, b = _matrix(a, width), _matrix(b, width)
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width >= 2.0**63:
        raise OverflowError("an inner product of these vectors may not fit into 64 bits")
    return a, np.ascontiguousarray(b.T)


def _codes(a: pa.ChunkedArray, b: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of both columns as numbers."""
    joint = pa.concat_arrays([a.combine_chunks(), b.combine_chunks()]).dictionary_encode().indices.to_numpy()
    return joint[: len(a)], joint[len(a) :]


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of each row's ``k`` highest scores, equal ones by
    column. Overwrites what it takes."""
    found, rows = [], np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(1)
        top = scores[rows, at]
        real = top > NONE
        found.append((rows[real], at[real], top[real]))
        scores[rows, at] = NONE
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64))


def _met(anchors: DataFrame, rows: DataFrame, strips: int, lanes: int):
    """Each strip of ``anchors`` grouped with each lane of ``rows``."""
    def dealt(side: DataFrame, own: str, n: int, other: str, m: int):
        part = F.pmod(F.xxhash64(F.lit(own), "id"), F.lit(n)).cast("int").alias(own)
        return side.toDF(*side.columns).select("*", part, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)).groupBy("strip", "lane")

    return dealt(anchors, "strip", strips, "lane", lanes).cogroup(dealt(rows, "lane", lanes, "strip", strips))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The hard negatives of each anchor and positive: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    ``is_anchor`` picks the anchors. The ``positives`` best other rows of an
    anchor's label are its positives; the ``negatives`` best rows of other
    labels that score ``low`` to ``high`` percent of a positive are that one's
    negatives. Higher scores come first, equal ones by the smaller key. A
    positive without a row in its window isn't listed, nor is any that scores
    below zero.

    Rows with a NULL key, label or vector, or with a NULL or non-finite number
    in the vector, take no part. Of rows with the same key one counts, that with
    the smallest label and vector. Shorter vectors count as padded with zeros.
    Numbers so large that a score may not fit into 64 bits raise an error.
    """
    spark = vectors.sparkSession
    work_root(spark)
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(x * SCALE))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound).select(
        F.col(key).alias("id"), F.struct(F.col(label).alias("label"), whole.alias("v"), is_anchor.alias("asks")).alias("row"))
    usable = usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint()
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    strips = -(-asking // STRIP_ROWS) or 1
    lanes = max(-(-n // LANE_ROWS), n // asking if asking else 1, 1)  # anchors are copied to no more rows than there are
    asked, rows = usable.where("asks").select("id", "label", "v"), usable.select("id", "label", "v")
    kind = usable.schema["id"].dataType.simpleString()

    def find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64))]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            a, b = _tile(anchors, rows)
            own, other = _codes(anchors["label"], rows["label"])
            itself = pc.fill_null(pc.index_in(anchors["id"], rows["id"]), -1).to_numpy()
            by_own, by_other = np.argsort(own, kind="stable"), np.argsort(other, kind="stable")
            for code in np.intersect1d(own, other):
                of_label = by_other[slice(*np.searchsorted(other[by_other], [code, code + 1]))]
                asking = by_own[slice(*np.searchsorted(own[by_own], [code, code + 1]))]
                for part in np.array_split(asking, len(asking) * len(of_label) // CELLS + 1):
                    scores = multiply(a[part], b[:, of_label])
                    scores[itself[part][:, None] == of_label] = NONE
                    i, j, top = best(scores, positives)
                    found.append((part[i], of_label[j], top))
        i, j, top = (np.concatenate(c) for c in zip(*found))
        return pa.table({"anchor_id": anchors["id"].take(pa.array(i)), "positive_id": rows["id"].take(pa.array(j)), "score": pa.array(top)})

    near = _met(asked, rows, strips, lanes).applyInArrow(find_positives, f"anchor_id {kind}, positive_id {kind}, score long")
    near = top_k_per_group(near, ["anchor_id"], [F.desc("score"), F.asc("positive_id")], positives).checkpoint()
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("p"))
    asked = asked.join(lists, "id").select("id", "label", "v", F.col("p.positive_id").alias("positive"), F.col("p.score").alias("score"))

    def find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            a, b = _tile(anchors, rows)
            own, other = _codes(anchors["label"], rows["label"])
            for part in np.array_split(np.arange(len(a)), len(a) * len(rows) // CELLS + 1):
                scores = multiply(a[part], b)
                scores[own[part][:, None] == other] = NONE
                asking = anchors.take(pa.array(part))
                limit = _matrix(asking["score"].combine_chunks(), positives)
                there = pc.list_value_length(asking["score"]).to_numpy()
                for p in range(positives):
                    mine = np.flatnonzero(there > p)
                    whole, rest = np.divmod(limit[mine, p], 100)
                    least, most = whole * low - (-rest * low) // 100, whole * high + rest * high // 100
                    near = scores[mine]
                    near[(near < least[:, None]) | (near > most[:, None])] = NONE
                    i, j, top = best(near, negatives)
                    of = asking.take(pa.array(mine[i]))
                    out["anchor_id"].append(of["id"])
                    out["positive_id"].append(pc.list_element(of["positive"], p))
                    out["positive_score"].append(pa.chunked_array([limit[mine[i], p]]))
                    out["negative_id"].append(rows["id"].take(pa.array(j)))
                    out["negative_score"].append(pa.chunked_array([top]))
        types = {name: pa.int64() if name.endswith("score") else anchors["id"].type for name in out}
        return pa.table({name: pa.chunked_array([c for column in columns for c in column.chunks], types[name]) for name, columns in out.items()})

    found = _met(asked, rows, strips, lanes).applyInArrow(
        find_negatives, f"anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long")
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives, "rank")
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
