"""Data mining and ML jobs: graphs, frequent patterns, sketches and predictive models."""
