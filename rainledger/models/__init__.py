"""Training, persistence and analysis of the tree ensembles that estimate rainfall."""
