"""DataFrame-in, DataFrame-out operators: station aggregates, ordering, links, graphs, PageRank, classification."""
