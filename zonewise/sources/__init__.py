"""Sources and sinks: tables, topics (Kafka or files) and append/upsert sinks."""

from zonewise.sources.tables import (
    FEATURES_SCHEMA, POSTS_SCHEMA, TOPIC_SCHEMA, ZONE_AREAS_SCHEMA,
    read_features, read_table, table_path, zone_areas,
)

__all__ = [
    "FEATURES_SCHEMA", "POSTS_SCHEMA", "TOPIC_SCHEMA", "ZONE_AREAS_SCHEMA",
    "read_features", "read_table", "table_path", "zone_areas",
]
