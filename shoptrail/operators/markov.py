"""Expected visits in an absorbing Markov chain, using distributed block matrix multiplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div
from shoptrail.operators.ranking import global_rank
from shoptrail.session import materialize, materialize_and_release

BLOCK_STATES = 512

_TOLERANCE = 1e-13
_PLACE = ("is_sum", "row", "column")
_BLOCK_SCHEMA = (
    "is_sum boolean, row bigint, column bigint, cells array<double>, grows boolean"
)


def compute_expected_visits(
    chain: DataFrame, targets: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Return ``(start, target, visits)``: a random walk's expected visits to each target.

    ``chain`` has ``(source, next, probability)``, and absorption must be possible from every
    state. ``targets`` has one column, ``target``. Unreachable pairs are omitted.

    The result is the sum of the powers of the transition matrix, restricted to the target columns.
    Given the partial sum ``S`` and the next power ``P``, each iteration computes ``S + P S`` and
    ``P P``, doubling the walk length covered. There is no subtraction, so zeros stay exact, and
    all-zero blocks are not stored.
    """
    states = targets.union(
        chain.select(F.explode(F.array("source", "next")))
    ).distinct()
    ranked = global_rank(materialize(states.toDF("state")), ["state"])
    state_index = materialize(
        ranked.select("state", (F.col("rank") - 1).alias("number"))
    )
    block_size = max(min(state_index.count(), block_states), 1)
    source_indexed = chain.join(state_index.toDF("source", "i"), "source")
    transitions = source_indexed.join(state_index.toDF("next", "j"), "next")
    diagonal = targets.join(state_index.toDF("target", "i"), "target")
    entries = transitions.select(
        F.lit(False).alias("is_sum"), "i", "j", "probability"
    ).union(diagonal.select(F.lit(True), "i", "i", F.lit(1.0)))
    blocks = materialize(_to_block_matrix(entries, block_size))
    while not blocks.where(F.col("is_sum") & F.col("grows")).isEmpty():
        blocks = materialize_and_release(_doubling_step(blocks, block_size), blocks)
    cell_index = F.col("cell")
    return (
        blocks.where("is_sum")
        .select("row", "column", F.posexplode("cells").alias("cell", "visits"))
        .where(F.col("visits") > 0)
        .withColumn("i", F.col("row") * block_size + floor_div(cell_index, block_size))
        .withColumn("j", F.col("column") * block_size + cell_index % block_size)
        .join(state_index.toDF("start", "i"), "i")
        .join(state_index.toDF("target", "j"), "j")
        .select("start", "target", "visits")
    )


def _build_block(
    rows: pa.Table | pa.RecordBatch, cells: np.ndarray, grows: bool
) -> pa.RecordBatch:
    """Build the block at the coordinates shared by ``rows``, or an empty batch if all zeros."""
    block_key = {name: [rows[name][0].as_py()] for name in _PLACE}
    block = pa.record_batch({**block_key, "cells": [cells.ravel()], "grows": [grows]})
    return block if cells.any() else block.slice(0, 0)


def _to_block_matrix(entries: DataFrame, block_size: int) -> DataFrame:
    def to_dense_block(rows: pa.Table) -> pa.Table:
        cells = np.zeros((block_size, block_size))
        cells[
            np.asarray(rows["i"]) % block_size, np.asarray(rows["j"]) % block_size
        ] = rows["probability"]
        return pa.Table.from_batches([_build_block(rows, cells, grows=True)])

    coords = {
        "row": floor_div(F.col("i"), block_size),
        "column": floor_div(F.col("j"), block_size),
    }
    return (
        entries.withColumns(coords)
        .groupBy(*_PLACE)
        .applyInArrow(to_dense_block, _BLOCK_SCHEMA)
    )


def _doubling_step(blocks: DataFrame, block_size: int) -> DataFrame:
    def to_matrix(cells: pa.ListScalar) -> np.ndarray:
        return np.asarray(cells.values).reshape(block_size, block_size)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulate products batch by batch. A term with a null ``left`` is the previous sum."""
        prev_sum = np.zeros((block_size, block_size))
        delta = np.zeros((block_size, block_size))
        for batch in batches:
            for left, right in zip(batch["left"], batch["cells"]):
                if left.is_valid:
                    delta += to_matrix(left) @ to_matrix(right)
                else:
                    prev_sum += to_matrix(right)
        yield _build_block(
            batch, prev_sum + delta, grows=bool((delta > prev_sum * _TOLERANCE).any())
        )

    left = blocks.where(~F.col("is_sum")).selectExpr(
        "row", "column AS inner", "cells AS left"
    )
    right = blocks.select(*_PLACE, "cells")
    products = left.join(right.withColumnRenamed("row", "inner"), "inner")
    terms = products.unionByName(right.where("is_sum"), allowMissingColumns=True)
    return terms.groupBy(*_PLACE).applyInArrow(sum_products, _BLOCK_SCHEMA)
