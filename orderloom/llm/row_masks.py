"""Semi and anti joins against a key list of any size, without shuffling the full rows.

A small list is broadcast directly, and a larger one as a Bloom filter. But a large corpus can have billions of
duplicates or rejected rows, exceeding the capacity of any bounded filter. Such a list becomes one bit per stored row:

1. Only each row's join keys and position (Parquet file and row index) are joined to the list.
2. The result is written to shared storage as bitmasks, each covering a bounded range of rows in one file.
3. The task that scans those rows reads their mask.

Nothing is broadcast or collected, and no other column is shuffled or sent to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.task_files import create_file, open_stream
from orderloom.operators.joins import (
    bloom_anti_join,
    bloom_join,
    join_many_to_one,
    exceeds_filter_capacity,
)
from orderloom.session import ScratchSpace, new_temp_path
from orderloom.sources.files import Folder

ROWS_PER_MASK = 2**20

_POSITION_PRESERVING_NODES = ("Project", "Filter", "SubqueryAlias")


def _row_position_columns(rows: DataFrame) -> list[Column] | None:
    """Return the mask id (``_mask``) and bit index (``_bit``) columns, or None unless ``rows`` scans Parquet directly."""
    plan_node = rows._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in _POSITION_PRESERVING_NODES:
        plan_node = plan_node.child()
    if plan_node.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = rows.metadataColumn("_metadata")
        rows.select(metadata["row_index"])
    except AnalysisException:
        return None
    bit_index = metadata["row_index"] % ROWS_PER_MASK
    mask_id = F.unhex(
        F.md5(
            F.concat_ws(":", metadata["file_path"], metadata["row_index"] - bit_index)
        )
    )
    return [mask_id.alias("_mask"), bit_index.cast("int").alias("_bit")]


def _write_mask(positions: pa.Table, folder: str) -> pa.Table:
    bit_indices = positions["_bit"].to_numpy()
    mask = np.zeros(bit_indices.max() + 1, bool)
    mask[bit_indices] = positions["_is_listed"].is_valid().to_numpy()
    with create_file(folder, positions["_mask"][0].as_py().hex()) as file:
        file.write(np.packbits(mask))
    return pa.table({"rows": [len(bit_indices)]})


def _read_bits(mask_ids: pa.Array, bit_indices: pa.Array, folder: str) -> pa.Array:
    encoded_ids, bit_indices, is_set = (
        mask_ids.dictionary_encode(),
        bit_indices.to_numpy(),
        np.zeros(len(bit_indices), bool),
    )
    for mask_index, mask_id in enumerate(encoded_ids.dictionary.to_pylist()):
        in_mask = encoded_ids.indices.to_numpy() == mask_index
        with open_stream(f"{folder}/{mask_id.hex()}") as file:
            is_set[in_mask] = np.unpackbits(np.frombuffer(file.read(), np.uint8))[
                bit_indices[in_mask]
            ]
    return pa.array(is_set)


def _is_listed(df: DataFrame, listed: DataFrame, keys: Sequence[str]) -> Column | None:
    """Write the masks and return a predicate that reads them, or None if masks are unnecessary or unsupported.

    Every row range gets a mask, even with no matches, so a missing file raises an error instead of giving a wrong result.
    """
    if (
        not exceeds_filter_capacity(listed)
        or (position_cols := _row_position_columns(df)) is None
    ):
        return None
    spark = df.sparkSession
    mask_dir = Folder(spark, new_temp_path(spark, "masks"))
    mask_dir.create()
    folder = mask_dir.path
    listed_keys = listed.select(*keys).distinct().withColumn("_is_listed", F.lit(True))
    with ScratchSpace(spark) as scratch:
        flagged = join_many_to_one(
            scratch.write(df.select(*keys, *position_cols)),
            listed_keys,
            keys,
            "left",
            row_id="_bit",
        )
        by_mask = flagged.select("_mask", "_bit", "_is_listed").groupBy("_mask")
        by_mask.applyInArrow(lambda rows: _write_mask(rows, folder), "rows long").agg(
            F.sum("rows")
        ).first()
    return F.arrow_udf(
        lambda mask_ids, bit_indices: _read_bits(mask_ids, bit_indices, folder),
        "boolean",
    )(*position_cols)


def semi_join_with_masks(
    df: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in the materialized table ``listed``. The join is null-safe and allows duplicate keys.

    Masks require a Parquet scan with only projections and filters. Other inputs fall back to ``bloom_join`` at any size.
    """
    is_listed = _is_listed(df, listed, keys)
    return (
        bloom_join(df, listed, keys, "left_semi")
        if is_listed is None
        else df.filter(is_listed)
    )


def anti_join_with_masks(
    df: DataFrame,
    listed: DataFrame,
    keys: Sequence[str],
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``semi_join_with_masks`` excludes. Falls back to ``bloom_anti_join`` when masks are not used."""
    is_listed = _is_listed(df, listed, keys)
    return (
        bloom_anti_join(df, listed, keys, all_keys)
        if is_listed is None
        else df.filter(~is_listed)
    )
