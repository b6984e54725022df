"""Generic DataFrame operators: projections, joins, aggregates, quantiles,
outliers, ordering, distributions and feature preparation."""
