"""DataFrame-to-DataFrame building blocks of a graph build."""
