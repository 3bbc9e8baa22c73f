"""Naive row-by-row reference implementations of the models."""

import numpy as np
import pandas as pd

from stopwise.plans import features_sql, transforms_sql
from tests.compare import run_sql


def load_standardized_loops(data_dir: str) -> dict[str, pd.DataFrame]:
    """Load the standardized features and `label` of each complete loop, in stop order."""
    query = f"""
        SELECT scaled.*, log_traveling_time AS label
        FROM ({transforms_sql.STANDARDIZED_FEATURES}) scaled
            JOIN ({features_sql.DESIGN_MATRIX}) plain USING (row_id)
        ORDER BY plain.stop_sequence, row_id"""
    return dict(iter(run_sql(query, data_dir).to_pandas().groupby("no_do")))


def loop_mae(df: pd.DataFrame, predictions) -> float:
    errors = (predictions - df.actual_sec).groupby(df.no_do).agg(["sum", "size"])
    return errors["sum"][errors["size"] >= 2].abs().mean()


def log_to_seconds(log_predictions) -> np.ndarray:
    return np.exp(np.clip(log_predictions, 0, 11)) - 1


def predict_trees(nodes: pd.DataFrame, features: pd.DataFrame) -> np.ndarray:
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def get_leaf_value(row: dict, node) -> float:
        while node.left_no != -1:
            value = row[node.feature_name]
            goes_left = (
                node.null_goes_left if value != value else value < node.threshold
            )
            node = nodes_by_key[
                node.tree_no, node.left_no if goes_left else node.right_no
            ]
        return node.leaf_value

    roots = [node for node in nodes_by_key.values() if node.node_no == 0]
    records = features.to_dict("records")
    return np.array(
        [sum(get_leaf_value(row, root) for root in roots) for row in records]
    )


def predict_network(weights: pd.DataFrame, sequence: np.ndarray) -> np.ndarray:
    """Run the LSTM forward pass over one loop and return the output at each time step."""

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    *layers, (_, head) = weights.sort_values("unit_no").groupby("layer_no")
    for _, layer in layers:
        gates = {
            name: (
                np.stack(units.input_weights),
                np.stack(units.state_weights),
                units.bias.values,
            )
            for name, units in layer.groupby("gate")
        }
        hidden = cell = np.zeros(len(layer) // 4)
        outputs = []
        for x in sequence:
            z = {
                name: w @ x + u @ hidden + bias for name, (w, u, bias) in gates.items()
            }
            cell = sigmoid(z["forget"]) * cell + sigmoid(z["input"]) * np.tanh(
                z["cell"]
            )
            hidden = sigmoid(z["output"]) * np.tanh(cell)
            outputs.append(hidden)
        sequence = np.array(outputs)
    return sequence @ head.input_weights.iloc[0] + head.bias.iloc[0]


def find_best_split(
    x: np.ndarray, y: np.ndarray, min_rows: int
) -> tuple[float, np.ndarray | None]:
    """Return the gain and left-child mask of the best split, found by exhaustive search."""

    def node_score(targets):
        return targets.sum() ** 2 / (len(targets) + 1)

    splits = [column < value for column in x.T for value in np.unique(column)]
    splits = [left for left in splits if min_rows <= left.sum() <= len(y) - min_rows]
    gains = [
        node_score(y[left]) + node_score(y[~left]) - node_score(y) for left in splits
    ]
    return (max(gains), splits[np.argmax(gains)]) if splits else (0, None)


def fit_predict_regression_tree(
    x: np.ndarray, y: np.ndarray, depth: int, min_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    (gain, left), means = find_best_split(x, y, min_rows), np.full(len(y), y.mean())
    if depth and gain > 0:
        for mask in (left, ~left):
            means[mask] = fit_predict_regression_tree(
                x[mask], y[mask], depth - 1, min_rows
            )
    return means


def fit_predict_best_first_tree(
    x: np.ndarray, y: np.ndarray, n_leaves: int, min_rows: int
) -> tuple:
    """Grow a tree leaf-wise and return each row's leaf mean and the tree depth."""
    leaves, means = [(np.arange(len(y)), 0)], np.empty(len(y))
    while len(leaves) < n_leaves:
        gains, left_masks = zip(
            *(find_best_split(x[rows], y[rows], min_rows) for rows, _ in leaves)
        )
        if max(gains) <= 0:
            break
        (rows, depth), left = leaves.pop(np.argmax(gains)), left_masks[np.argmax(gains)]
        leaves += [(rows[left], depth + 1), (rows[~left], depth + 1)]
    for rows, _ in leaves:
        means[rows] = y[rows].mean()
    return means, max(depth for _, depth in leaves)


def isolation_scores(
    x_train: np.ndarray, x_test: np.ndarray, n_trees: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(x_train))

    def average_path_length(n):
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n if n else 0

    def path_lengths(sample, queries, depth):
        columns = [
            index for index, values in enumerate(sample.T) if len(set(values)) > 1
        ]
        if depth == 8 or not len(columns):
            return depth + average_path_length(len(sample))
        column = rng.choice(columns)
        lengths = np.empty(len(queries))
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for op in (np.less, np.greater_equal):
            mask = op(queries[:, column], threshold)
            lengths[mask] = path_lengths(
                sample[op(sample[:, column], threshold)], queries[mask], depth + 1
            )
        return lengths

    total = sum(
        path_lengths(rng.permutation(x_train)[:sample_size], x_test, 0)
        for _ in range(n_trees)
    )
    return 2 ** (-total / n_trees / average_path_length(sample_size))
