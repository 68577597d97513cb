"""Data sources: files, sockets, Kafka and replays of stored tables."""
