"""forgeline: a Spark-native engine for multi-sensor robot forming data.

Raw position and force readings from two robot arms are cleaned,
deduplicated, aligned on one timeline per run, gap-filled, and turned into
per-sample kinematic features and per-run statistics.  Every step is a
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions,
so Catalyst plans the whole dataflow and executors do all of the work.
"""

from forgeline.config import SensorLayout, DEFAULT_LAYOUT

__all__ = ["SensorLayout", "DEFAULT_LAYOUT"]
