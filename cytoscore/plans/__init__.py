"""End-to-end batch jobs: each reads tables from paths, runs operators and writes its results."""
