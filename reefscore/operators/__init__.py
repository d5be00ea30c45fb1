"""DataFrame-to-DataFrame operators: relational helpers, survey operators and scores."""
