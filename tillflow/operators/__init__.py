"""General-purpose, skew-resistant DataFrame operators: no single key can overload a task."""
