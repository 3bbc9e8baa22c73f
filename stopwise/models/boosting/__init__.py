"""Gradient-boosted regression trees, trained by iterative aggregation over the full dataset.

Trees are grown sequentially, each on the residuals of the previous ones. A training step adds a
tree level or fits the leaf values, and needs one histogram aggregated across all tasks. Models
trained together share the binned rows and the steps. MLlib's boosting works similarly, but does
not support Huber or quantile loss, missing values or a limit on the number of leaves.

Histograms use complex numbers so that a row's value and count are accumulated in one operation.
"""
