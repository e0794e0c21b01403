"""Reading tables, topic-shaped records and landing folders."""
