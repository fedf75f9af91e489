"""DataFrame operators: lines, link graph, single rounds and the ranking loop."""
