"""Reading and writing tables: declared-schema scans, CSV, saved stages."""

from churnkit.sources.tables import (
    ChurnInputs, load_inputs, read_csv_table, read_input, read_saved, write_table,
)

__all__ = ["ChurnInputs", "load_inputs", "read_csv_table", "read_input", "read_saved", "write_table"]
