"""Spatial and graph analysis of the network: interchanges, hot spots, journeys and centrality."""
