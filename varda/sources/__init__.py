"""Sources and sinks: raw tables, text exports, JSON payloads and model stores."""

from varda.sources.tables import SCHEMAS, WEATHER_MEASURES, read_table, table_exists, table_path

__all__ = ["SCHEMAS", "WEATHER_MEASURES", "read_table", "table_exists", "table_path"]
