"""k-fold training of MLlib tree ensembles, scoring and early stopping."""
