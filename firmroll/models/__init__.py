"""Models trained on the registry, using Spark for aggregation and scoring."""
