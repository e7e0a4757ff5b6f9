"""Sum the powers of a transition matrix using block Gauss-Jordan elimination on square tiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

_TILE_SCHEMA = "row bigint, column bigint, cells array<double>"


def _tile_to_table(row: int, column: int, cells: np.ndarray) -> pa.Table:
    return pa.table({"row": [row], "column": [column], "cells": [cells.ravel()]})


def _assemble_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    def build_tile(group: pa.Table) -> pa.Table:
        cells = np.bincount(
            group["cell"].to_numpy(), group["value"].to_numpy(), tile_size * tile_size
        )
        return _tile_to_table(
            group["row"][0].as_py(), group["column"][0].as_py(), cells
        )

    return entries.groupBy("row", "column").applyInArrow(build_tile, _TILE_SCHEMA)


def _eliminate_pivot_block(
    tiles: DataFrame, pivot: int, num_blocks: int, tile_size: int
) -> DataFrame:
    """Update each tile to include walks that pass through the pivot block any number of times."""

    def update_tile(key: tuple, inputs: pa.Table) -> pa.Table:
        row, column = (index.as_py() for index in key)
        coords = zip(inputs["row"].to_pylist(), inputs["column"].to_pylist())
        matrices = (
            cells.values.to_numpy().reshape(tile_size, tile_size)
            for cells in inputs["cells"]
        )
        tiles_by_coord = dict(zip(coords, matrices))
        required_coords = ((row, column), (row, pivot), (pivot, pivot), (pivot, column))
        current, to_pivot, pivot_tile, from_pivot = (
            tiles_by_coord.get(coord, np.zeros((tile_size, tile_size)))
            for coord in required_coords
        )
        return _tile_to_table(
            row,
            column,
            current
            + to_pivot @ np.linalg.solve(np.eye(tile_size) - pivot_tile, from_pivot),
        )

    for axis in ("row", "column"):
        all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
        target_blocks = F.when(F.col(axis) == pivot, all_blocks).otherwise(
            F.array(axis)
        )
        tiles = tiles.withColumn(f"for_{axis}", F.explode(target_blocks))
    return tiles.groupBy("for_row", "for_column").applyInArrow(
        update_tile, _TILE_SCHEMA
    )


def compute_expected_visits(
    transitions: DataFrame, states: DataFrame, states_per_tile: int = 1000
) -> DataFrame:
    """Return the expected visits to ``target`` from ``origin`` as ``value``, omitting zeros.

    ``transitions`` holds single-step probabilities in the same columns, and ``states`` is a
    single-column DataFrame of states. Every walk must terminate. Each task holds four square
    tiles with a dimension of roughly ``states_per_tile``.
    """
    num_blocks = max(math.ceil(states.count() / states_per_tile), 1)
    state_index = stage(
        states.toDF("state")
        .withColumn("block", F.pmod(F.xxhash64("state"), F.lit(num_blocks)))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("block").orderBy("state")) - 1,
        )
    )
    tile_size = (state_index.agg(F.max("place")).first()[0] or 0) + 1
    origins = state_index.toDF("origin", "row", "i")
    targets = state_index.toDF("target", "column", "j")
    entries = lookup_join(
        lookup_join(transitions, origins, "origin"), targets, "target"
    )
    tiles = _assemble_tiles(
        entries.withColumn("cell", F.col("i") * tile_size + F.col("j")), tile_size
    )
    for pivot in range(num_blocks):
        tiles = stage(_eliminate_pivot_block(tiles, pivot, num_blocks, tile_size))
    cells = (
        tiles.select("row", "column", F.posexplode("cells").alias("cell", "value"))
        .filter(F.col("value") != 0)
        .withColumns(
            {"i": F.floor(F.col("cell") / tile_size), "j": F.col("cell") % tile_size}
        )
    )
    expected_visits = cells.join(origins, ["row", "i"]).join(targets, ["column", "j"])
    return expected_visits.select("origin", "target", "value")
