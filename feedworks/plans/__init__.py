"""End-to-end pipelines that read configuration, run the operators and write the tables."""
