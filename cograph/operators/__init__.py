"""DataFrame-to-DataFrame operators: mentions, graph, ranking, communities."""
