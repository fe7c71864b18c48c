"""Shuffle billions of small integer records as packed binary blocks to avoid per-row overhead."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from curbline.llm.kernels.parcels import pack, repack, unpack
from curbline.llm.ordering import group_by_partition_id


class PackedShuffle:
    """Shuffles records with the given NumPy ``fields`` by a ``group`` key from 0 to ``num_groups - 1``.

    Tasks :meth:`pack` their records into rows of ``SCHEMA``, Spark groups the rows, and a grouped map unpacks them.
    """

    SCHEMA = "group int, records long, payload binary"

    def __init__(self, num_groups: int, fields: dict[str, str], fan_out: int = 512):
        self.groups = num_groups
        self._fan_out = fan_out
        self._span = 1
        self._layout = np.dtype([("group", "<u4"), *fields.items()])
        while self._span * fan_out < num_groups:
            self._span *= fan_out

    def pack(self, **columns: np.ndarray) -> pa.RecordBatch:
        """Serialize records into binary blocks, given a ``group`` array and one array per field."""
        return pack(self._layout, columns, self._span)

    def unpack(self, blocks: pa.Table) -> dict[str, np.ndarray]:
        """Deserialize the records of one group. Order is not guaranteed."""
        return unpack(self._layout, blocks)

    def grouped(self, blocks: DataFrame) -> GroupedData:
        """Group the packed blocks by ``group``.

        Splitting a batch across millions of groups would leave one record per block. Each batch is therefore split into
        at most ``fan_out`` blocks, and each further factor of ``fan_out`` groups adds a shuffle and repack stage.
        """
        groups_per_block = self._span
        while groups_per_block > 1:
            groups_per_block //= self._fan_out
            shuffled = blocks.hint("rebalance", "group").sortWithinPartitions("group")
            blocks = shuffled.mapInArrow(
                partial(repack, self._layout, groups_per_block), self.SCHEMA
            )
        return group_by_partition_id(blocks, "group", self.groups)
