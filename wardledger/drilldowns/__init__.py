"""Detail rows and intermediate aggregates for tracing management report figures back to their source."""
