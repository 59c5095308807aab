"""Sources and sinks: the message topic, record tables, snapshots and the warehouse."""
from gavel.sources.tables import canonical, conform_schema, export_with_markers, read_legacy_table
from gavel.sources.topic import decode_messages, read_kafka_topic, read_topic_dump, topic_scan
from gavel.sources.warehouse import warehouse_query_scan, write_jdbc_table

__all__ = [
    "canonical", "conform_schema", "decode_messages", "export_with_markers",
    "read_kafka_topic", "read_legacy_table", "read_topic_dump", "topic_scan", "warehouse_query_scan",
    "write_jdbc_table",
]
