"""Sources and sinks."""

from linescope.sources.readers import (
    in_period, parse_date_arg, read_building_registry, read_extract, read_period, read_table,
)
from linescope.sources.sinks import (
    append_rows, replace_partition_values, replace_partitions, write_by_status, write_snapshot,
)

__all__ = [
    "in_period", "parse_date_arg", "read_building_registry", "read_extract", "read_period", "read_table",
    "append_rows", "replace_partition_values", "replace_partitions", "write_by_status", "write_snapshot",
]
