"""Change-topic readers (files and Kafka) and the lake layout."""
