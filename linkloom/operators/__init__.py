"""DataFrame-to-DataFrame operators: link extraction, graph structure, ranking and estimates."""
