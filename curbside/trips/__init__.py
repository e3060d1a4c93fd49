"""Jobs that apply inserts, updates and deletes to the trip table and query it across versions."""
