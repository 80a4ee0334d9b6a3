"""A Bloom filter for pruning most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import share

_MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter with no false negatives. Its size is capped, so more keys only raise the false positive rate."""

    slots: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, key_col: str) -> "KeyFilter":
        """Build a filter from a column of 64-bit hashes."""
        slots = np.zeros(min(4 * rows.count() + 1, _MAX_SLOTS), np.int64)
        mask_expr = F.expr(
            f"bit_or(shiftleft(1L, {key_col} & 63) | shiftleft(1L, shiftright({key_col}, 6) & 63))"
        )
        slot_masks = (
            rows.groupBy(
                F.expr(f"pmod(shiftright({key_col}, 12), {len(slots)}) AS slot")
            )
            .agg(mask_expr)
            .toArrow()
        )
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(share(rows.sparkSession, slots))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots.value
        masks = (1 << (keys & 63)) | (1 << ((keys >> 6) & 63))
        return slots[(keys >> 12) % len(slots)] & masks == masks
