"""Hard negatives for contrastive training, by exact integer products of embeddings.

For an anchor and one of its best matches of the same label (a positive), the
hard negatives are the best rows of other labels that score clearly lower than
the positive, yet not so low that they teach nothing.

Scores are inner products of components scaled to integers. Several rows are
packed into one wide integer for each component: their components are made
non-negative and put into fields so wide that no sum of products can run over
into the next field. One multiplication by the anchor's component then serves
all of these rows, and the exact scores are read out of the fields. The wide
integers lie in the 53 exact bits of a float, so that a matrix product does the
work; components too large for that are packed into Python's own integers.

Anchors and rows meet in blocks of bounded size. Of each block only the best
few rows of every anchor go on to be compared with those of other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.storage import materialize
from cograph.workers import ship_package

# Rows and anchors that meet in one task. With 64 components they take about 150 MB there.
BLOCK_ROWS = 160_000
BLOCK_ANCHORS = 32_000
# Anchors and rows of one matrix product.
ANCHORS_AT_ONCE = 1_024
ROWS_AT_ONCE = 4_096
# Integers up to 2**53 are exact in a float.
EXACT_BITS = 53
# Rows packed into one of Python's integers.
WIDE_FIELDS = 16


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every row (integers, one line for each anchor)."""
    count, size = rows.shape
    if not size or not count or not len(anchors):
        return np.zeros((len(anchors), count), np.int64)
    least_a, least_r = int(anchors.min()), int(rows.min())
    largest = size * (int(anchors.max()) - least_a) * (int(rows.max()) - least_r)
    bits = max(1, largest.bit_length())
    fields, kind = (EXACT_BITS // bits, np.float64) if bits <= EXACT_BITS else (WIDE_FIELDS, object)
    groups = -(-count // fields)
    biased = np.zeros((groups * fields, size), np.int64 if kind is np.float64 else object)
    biased[:count] = rows.astype(biased.dtype) - least_r
    wide = sum(biased[f::fields] * (1 << f * bits) for f in range(fields))
    product = (anchors.astype(biased.dtype) - least_a).astype(kind) @ wide.astype(kind).T
    product = product.astype(biased.dtype)
    out = np.empty((len(anchors), groups * fields), biased.dtype)
    for f in range(fields):
        out[:, f::fields] = (product >> f * bits) & ((1 << bits) - 1)
    out = out[:, :count]
    # Take the effect of the two biases out again.
    out += least_r * anchors.astype(biased.dtype).sum(1)[:, None]
    out += least_a * rows.astype(biased.dtype).sum(1) - size * least_a * least_r
    return out.astype(np.int64)


def best_rows(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int, allowed) -> tuple[np.ndarray, ...]:
    """For each anchor and each of its score ranges, the ``keep`` best rows, earlier ones first in a tie.

    ``low`` and ``high`` have a line for each anchor and a column for each
    range, both ends included. ``allowed(a, r)`` tells which pairs of anchor
    and row numbers may be used. Returns anchor, range, row and score.
    """
    ranges = low.shape[1]
    floor = low - 1
    held = [np.zeros(0, np.int64)] * 3  # anchor * ranges + range, row, score
    start, step = 0, 64
    while start < len(rows):
        scores = packed_products(anchors, rows[start:start + step])
        near = (scores > floor.min(1)[:, None]) & (scores <= high.max(1)[:, None])
        a, r = np.nonzero(near)
        s = scores[a, r]
        fit = allowed(a, r + start)
        a, r, s = a[fit], r[fit] + start, s[fit]
        found = [held]
        for w in range(ranges):
            take = (s > floor[a, w]) & (s <= high[a, w])
            found.append([a[take] * ranges + w, r[take], s[take]])
        place, r, s = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((r, -s, place))
        place, r, s = place[order], r[order], s[order]
        nth = np.arange(len(place)) - np.searchsorted(place, place)
        held = [c[nth < keep] for c in (place, r, s)]
        full = nth == keep - 1
        floor.reshape(-1)[place[full]] = s[full]
        start += step
        step = min(2 * step, ROWS_AT_ONCE)  # small at first, while every row is among the best
    return held[0] // ranges, held[0] % ranges, held[1], held[2]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of integers as lines of a matrix, short ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _longest(*columns: pa.ChunkedArray) -> int:
    return max((int(np.diff(c.combine_chunks().offsets.to_numpy()).max(initial=0)) for c in columns), default=0)


def _in_parts(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The anchors' vectors in parts of bounded size, each with all rows' vectors."""
    size = _longest(anchors["vector"], rows["vector"])
    matrix = _matrix(rows["vector"], size)
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = anchors.slice(start, ANCHORS_AT_ONCE)
        yield part, _matrix(part["vector"], size), matrix


def _met_in_blocks(anchors: DataFrame, rows: DataFrame, by: list[str], n_anchors: int, n_rows: int):
    """Every anchor block together with every row block, apart for each value of ``by``."""
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    anchor_blocks = max(1, -(-n_anchors // BLOCK_ANCHORS))
    row_blocks = max(-(-n_rows // BLOCK_ROWS), -(-2 * cores // anchor_blocks))

    def spread(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Both sides come from one table; new column instances keep them apart.
        return df.select(*[F.col(c).alias(c) for c in df.columns]).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    keys = [*by, "_a", "_r"]
    return (spread(anchors, "_a", anchor_blocks, "_r", row_blocks).groupBy(*keys)
            .cogroup(spread(rows, "_r", row_blocks, "_a", anchor_blocks).groupBy(*keys)))


def _first(found: DataFrame, by: list[str], keep: int) -> DataFrame:
    """The ``keep`` best of the rows that the blocks gave for each value of ``by``, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(items: DataFrame, anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    Components become ``floor(scale * x)`` and the score of two rows is the
    inner product of these integers. An anchor's positives are its first
    ``positives`` other rows of the same label, best score first, ties by
    smaller key. For each of them come the first ``negatives`` rows of other
    labels whose score is at least ``low`` and at most ``high`` percent of the
    positive's. Fewer come where there are fewer.

    Rows with a null key, label or vector, or a null or non-finite component,
    take no part. Of rows that share a key, the one with the smallest label and
    vector counts. A shorter vector is filled up with zeros. Anchors without
    positives give no rows, nor does an empty table; other columns are not
    looked at. Scores must fit 64 bits.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    """
    spark = items.sparkSession
    ship_package(spark)
    whole = items.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                         F.col(vector).cast("array<double>").alias("x"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = whole.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & finite).select(
        "id", F.struct("label", F.transform("x", lambda v: F.floor(v * scale).cast("long")).alias("vector"), "anchor").alias("row"))
    rows = materialize(scaled.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    n_anchors, n_rows = anchors.count(), rows.count()

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, out = right["id"].to_numpy(), []
        for part, vectors, matrix in _in_parts(left, right):
            own = part["id"].to_numpy()
            any_score = np.full((len(part), 1), np.iinfo(np.int64).max)
            a, _, r, s = best_rows(vectors, matrix, 1 - any_score, any_score, positives, lambda a, r: own[a] != ids[r])
            out.append(pa.table({"anchor_id": own[a], "id": ids[r], "score": s}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "id", "score")})

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, out = right["id"].to_numpy(), []
        codes = pa.chunked_array([*left["label"].chunks, *right["label"].chunks], right["label"].type).combine_chunks().dictionary_encode()
        codes = codes.indices.to_numpy()
        own_codes, codes = codes[:len(left)], codes[len(left):]
        done = 0
        for part, vectors, matrix in _in_parts(left, right):
            label_of = own_codes[done:done + len(part)]
            done += len(part)
            match = _matrix(part["scores"], positives)
            known = np.arange(positives) < np.array(part["scores"].combine_chunks().value_lengths())[:, None]
            least = np.where(known, -(-low * match // 100), 1)
            most = np.where(known, high * match // 100, 0)
            a, w, r, s = best_rows(vectors, matrix, least, most, negatives, lambda a, r: label_of[a] != codes[r])
            out.append(pa.table({"anchor_id": part["id"].to_numpy()[a], "place": w + 1, "id": ids[r], "score": s}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "place", "id", "score")})

    near = _met_in_blocks(anchors, rows, ["label"], n_anchors, n_rows).applyInArrow(same_label, "anchor_id long, id long, score long")
    chosen = materialize(_first(near, ["anchor_id"], positives))
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    far = _met_in_blocks(anchors.join(scores, "id"), rows, [], n_anchors, n_rows).applyInArrow(
        other_labels, "anchor_id long, place long, id long, score long")
    hard = _first(far, ["anchor_id", "place"], negatives)
    matches = chosen.select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
    return hard.join(matches, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
