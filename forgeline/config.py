"""Static description of the sensor cell: arms, axes, channels and options.

Every per-channel expression in the library is generated from a
:class:`SensorLayout`, so the twelve channel columns are never spelled out
by hand in the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SensorLayout:
    """Channels of the cell and the numeric conventions of the pipeline.

    ``block_us`` is the length of the time blocks that split one run into
    independently scheduled pieces: every ordered per-run computation works
    block by block and only passes small per-block summaries between
    neighbouring blocks, so a very long or very dense run never lands in a
    single task.

    ``rows_per_block`` is for runs recorded so densely that one such block is too
    much for a task: blocks with more readings are cut further, at quantiles of
    their instants.  This reads the readings once more; results don't change.
    """

    robots: tuple[str, ...] = ("1", "2")
    position_fields: tuple[str, ...] = ("x", "y", "z")
    force_fields: tuple[str, ...] = ("fx", "fy", "fz")
    fill_digits: int = 3
    distance_channels: tuple[str, ...] = ("x_1", "y_1", "z_1", "x_2", "y_2")
    block_us: int = 10_000_000
    rows_per_block: int | None = None
    encoder_type: str = "encoder"
    load_cell_type: str = "load_cell"
    nominal_period_ms: dict = field(
        default_factory=lambda: {"encoder": 12.0, "load_cell": 10.0}
    )

    @property
    def channels(self) -> list[str]:
        """The twelve channel columns in published order (alphabetical)."""
        names = [
            f"{f}_{r}"
            for f in self.position_fields + self.force_fields
            for r in self.robots
        ]
        return sorted(names)

    @property
    def position_channels(self) -> list[str]:
        """Position channels, arm by arm, in x, y, z order."""
        return [f"{f}_{r}" for r in self.robots for f in self.position_fields]

    @property
    def force_channels(self) -> list[str]:
        return [f"{f}_{r}" for r in self.robots for f in self.force_fields]

    def is_position(self, channel: str) -> bool:
        return channel.split("_")[0] in self.position_fields

    def speed_name(self, channel: str) -> str:
        """``x_1`` -> ``vx_1``."""
        return "v" + channel

    def accel_name(self, channel: str) -> str:
        """``x_1`` -> ``ax_1``."""
        return "a" + channel

    def arm_channels(self, robot: str, fields: tuple[str, ...]) -> list[str]:
        return [f"{f}_{robot}" for f in fields]


DEFAULT_LAYOUT = SensorLayout()
