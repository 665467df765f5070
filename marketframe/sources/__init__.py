"""Sources and sinks: table readers, payload and log decoders, workbook import, writers."""

from marketframe.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
