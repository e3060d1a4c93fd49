"""Order messages: encoding and decoding, streaming ingestion into the order table, and real-time metrics."""
