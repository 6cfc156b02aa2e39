"""Analytics on the bipartite graph of contributors and repositories."""
