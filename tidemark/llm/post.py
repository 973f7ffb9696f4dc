"""Route many small entries to integer addresses as packed binary batches, using the multi-stage shuffle in `relay`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import pack_binary, unpack_binary
from tidemark.llm.relay import ShuffleStage, plan_shuffle_stages
from tidemark.llm.shards import Shards
from tidemark.llm.texts import Columns

Entries = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class PackedShuffle:
    """A shuffle of entries that have a destination `to`, less than `addresses`, and `fields` of the given NumPy dtypes.

    Each sender emits at most 2^`fan_bits` packets, regardless of the number of addresses. A packet's `shard` column is
    the next node on its route, or its destination address after the last stage.
    """

    addresses: int
    fields: Mapping[str, str]
    fan_bits: int

    @property
    def schema(self) -> str:
        return ", ".join(["shard int", *(f"{name} binary" for name in self._types)])

    def wrap(
        self, sender: int, entries: Entries, stage: ShuffleStage | None = None
    ) -> Columns:
        """Pack entries into packets for the given shuffle stage, which defaults to the first."""
        stage = stage or self._hops[0]
        order = np.argsort(entries["to"], stable=True)
        nodes, offsets = stage.route(
            sender, entries["to"][order].astype(np.uint64) << np.uint64(64 - sum(stage))
        )
        sorted_entries = {
            name: entries[name][order].astype(dtype)
            for name, dtype in self._types.items()
        }
        boundaries = np.unique(offsets)
        return {
            "shard": nodes[np.diff(offsets) > 0],
            **{
                name: pack_binary(values, boundaries)
                for name, values in sorted_entries.items()
            },
        }

    def open(self, packets: pa.Table) -> Entries:
        return {
            name: unpack_binary(packets[name], dtype)[0]
            for name, dtype in self._types.items()
        }

    def forward(self, shards: Shards, packets: DataFrame) -> DataFrame:
        """Route the packets produced by `wrap` through any remaining shuffle stages."""
        for stage in self._hops[1:]:
            packets = shards.by_group(
                packets, ["shard"], partial(self._rewrap, stage), self.schema
            )
        return packets

    def _rewrap(self, stage: ShuffleStage, packets: pa.Table) -> Columns:
        return self.wrap(packets["shard"][0].as_py(), self.open(packets), stage)

    @property
    def _types(self) -> dict[str, str]:
        return {"to": "<u4", **self.fields}

    @property
    def _hops(self) -> list[ShuffleStage]:
        return plan_shuffle_stages(self.addresses, self.fan_bits)
