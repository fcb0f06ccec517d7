"""Simple, unoptimized reference implementations used to verify the library's results."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from stratafit.params import TrainingParams
from stratafit.plans.inputs import WITH_INPUTS_SQL
from tests.comparing import sql_rows

Cell = tuple[int, int, float]
Node = tuple[str, int]
Vectors = dict[Node, np.ndarray]


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that can reference the shared input CTEs, such as ``cells`` and ``usable``."""
    return sql_rows(data_dir, f"{WITH_INPUTS_SQL} {query}")


def load_stored_vectors(data_dir: str) -> Vectors:
    """Load the usable vectors of the stored model."""
    return {
        (side, id_): np.array(x)
        for side, id_, x in select(data_dir, "SELECT * FROM usable")
    }


def entries_to_vectors(entries: DataFrame) -> Vectors:
    """Collect ``(side, id, factor, value)`` rows into vectors.

    Asserts that no factor is missing or duplicated.
    """
    values = defaultdict(list)
    table = entries.select("side", "id", "factor", "value").toArrow().sort_by("factor")
    for side, id_, factor, value in zip(*table.to_pydict().values(), strict=True):
        assert factor == len(values[side, id_])
        values[side, id_].append(value)
    return {node: np.array(vector, float) for node, vector in values.items()}


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    """Assert that the ids match and their vectors are equal within ``tolerance``."""
    assert actual.keys() == expected.keys()
    actual_rows = [actual[node] for node in expected]
    expected_rows = list(expected.values())
    np.testing.assert_allclose(
        actual_rows, expected_rows, rtol=0, atol=tolerance, equal_nan=False
    )


def ends(cell: tuple) -> tuple[Node, Node]:
    """Return a cell's user and item nodes."""
    return ("W", cell[0]), ("H", cell[1])


def degrees(cells: Iterable[tuple]) -> Counter:
    """Count the cells of each user and item."""
    return Counter(node for cell in cells for node in ends(cell))


def filter_scorable(cells: Iterable[tuple], vectors: Vectors) -> list[tuple]:
    """Return the cells that have both a user vector and an item vector."""
    return [cell for cell in cells if all(node in vectors for node in ends(cell))]


def sse(cells: Iterable[Cell], vectors: Vectors) -> float:
    """Compute the sum of squared errors."""
    return math.fsum(
        (rating - vectors["W", u] @ vectors["H", i]) ** 2 for u, i, rating in cells
    )


def rmse(cells: list[Cell], vectors: Vectors) -> float:
    """Compute the root mean squared error."""
    return math.sqrt(sse(cells, vectors) / len(cells))


def block_map(cells: list[tuple], num_blocks: int) -> dict[Node, int]:
    """Map each user and item id, from 1 to the largest in ``cells``, to its block."""
    return {
        (side, int(id_)): block
        for axis, side in enumerate("WH")
        for block, ids in enumerate(
            np.array_split(np.arange(max(cell[axis] for cell in cells)) + 1, num_blocks)
        )
        for id_ in ids
    }


def group_by_block(
    cells: Iterable[tuple], blocks: dict[Node, int]
) -> defaultdict[tuple, list]:
    """Group cells by block, preserving input order."""
    grouped = defaultdict(list)
    for cell in cells:
        grouped[tuple(blocks[node] for node in ends(cell))].append(cell)
    return grouped


def stratum_blocks(stratum: int, num_blocks: int) -> list[tuple[int, int]]:
    """Return the blocks of a stratum, sorted by user block."""
    return sorted(((item + stratum) % num_blocks, item) for item in range(num_blocks))


def nodes_in_block(
    block: tuple[int, int], blocks: dict[Node, int], vectors: Vectors
) -> list[Node]:
    """Return the nodes in a block's user and item ranges that have a vector."""
    return [node for node in vectors if blocks.get(node) == block["WH".index(node[0])]]


def chronological_cells(data_dir: str) -> list[Cell]:
    """Sum the ratings per cell and sort by earliest date (nulls last), then by user and item."""
    rows = select(
        data_dir,
        "SELECT min(rated_on), user_id, item_id, sum(rating) FROM valid GROUP BY ALL",
    )
    return [row[1:] for row in sorted((day or date.max, *cell) for day, *cell in rows)]


def train_block(
    cells: list[Cell],
    vectors: Vectors,
    first_update: int,
    params: TrainingParams,
    counts: Counter | None = None,
    penalized: Iterable[Node] = (),
) -> tuple[int, float, float]:
    """Run SGD over the cells in order, updating ``vectors`` in place.

    Returns the number of accepted updates and the guarded loss before and after training.
    """

    def compute_loss() -> float:
        if not params.guard:
            return math.nan
        penalty = math.fsum(vectors[node] @ vectors[node] for node in penalized)
        return sse(cells, vectors) + (
            params.reg * penalty if params.guard == "objective" else 0
        )

    counts = counts or degrees(cells)
    initial_loss = current_loss = compute_loss()
    for n_accepted, cell in enumerate(cells):
        user, item = ends(cell)
        w, h = vectors[user], vectors[item]
        step = params.gain * (params.tau + first_update + n_accepted) ** -params.beta
        error = cell[2] - w @ h
        vectors[user] = w + 2 * step * (error * h - params.reg * w / counts[user])
        vectors[item] = h + 2 * step * (error * w - params.reg * h / counts[item])
        new_loss = compute_loss()
        if params.guard and not new_loss < current_loss:
            vectors[user], vectors[item] = w, h
            return n_accepted, initial_loss, current_loss
        current_loss = new_loss
    return len(cells), initial_loss, current_loss


def train_reference_model(
    cells: list[Cell],
    params: TrainingParams,
    updates_per_epoch: int,
    start: Vectors | None = None,
) -> Vectors:
    """Train a model with stratified SGD, using NumPy's random number generator."""
    rng = np.random.default_rng(1)
    counts = degrees(cells)
    vectors = {node: rng.random(params.rank) for node in counts} | (start or {})
    grouped = group_by_block(sorted(cells), block_map(cells, params.num_blocks))
    for epoch in range(params.epochs):
        for stratum in rng.permutation(params.num_blocks):
            for block in stratum_blocks(stratum, params.num_blocks):
                rng.shuffle(grouped[block])
                reg_counts = counts if params.degree_scope == "global" else None
                train_block(
                    grouped[block],
                    vectors,
                    epoch * updates_per_epoch,
                    params,
                    reg_counts,
                )
    return vectors


def train_stratum_chronologically(
    data_dir: str, stratum: int, params: TrainingParams
) -> tuple[Vectors, list[tuple]]:
    """Train the stored model on one stratum, processing each block's cells in date order.

    Returns the vectors and a report of each block's cell count, accepted updates and final loss.
    """
    vectors = load_stored_vectors(data_dir)
    cells = chronological_cells(data_dir)
    blocks = block_map(cells, params.num_blocks)
    grouped = group_by_block(filter_scorable(cells, vectors), blocks)
    report = []
    for block in stratum_blocks(stratum, params.num_blocks):
        nodes = nodes_in_block(block, blocks, vectors)
        n_accepted, _, loss = train_block(
            grouped[block], vectors, 0, params, penalized=nodes
        )
        report.append((*block, len(grouped[block]), n_accepted, loss))
    return vectors, report


def train_chronologically(data_dir: str, params: TrainingParams) -> Vectors:
    """Train the stored model with strata in ascending order and each block's cells by date."""
    vectors = load_stored_vectors(data_dir)
    cells = chronological_cells(data_dir)
    [(n_ratings,)] = select(data_dir, "SELECT count(*) FROM valid")
    d = params.num_blocks
    grouped = group_by_block(filter_scorable(cells, vectors), block_map(cells, d))
    for epoch in range(params.epochs):
        for stratum in range(d):
            for block in stratum_blocks(stratum, d):
                train_block(
                    grouped[block], vectors, epoch * d * (n_ratings // d), params
                )
    return vectors


def solve_ridge(
    cells: Iterable[Cell], side: str, fixed_vectors: Vectors, reg: float
) -> Vectors:
    """Solve a ridge regression for each id on ``side``, holding the other side's vectors fixed.

    Ids that share no cell with a fixed vector are omitted.
    """
    rows_by_node = defaultdict(list)
    for cell in cells:
        target, neighbor = ends(cell) if side == "W" else ends(cell)[::-1]
        if neighbor in fixed_vectors:
            rows_by_node[target].append([*fixed_vectors[neighbor], cell[2]])
    solutions = {}
    for node, rows in rows_by_node.items():
        rank = len(rows[0]) - 1
        augmented = np.vstack([rows, math.sqrt(reg) * np.eye(rank, rank + 1)])
        solutions[node] = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0]
    return solutions


def personalize_users(
    events: Iterable[tuple], stored: Vectors
) -> tuple[Vectors, Counter]:
    """User vectors and event counts after distinct ``(event_id, user, item, rating)`` events."""
    vectors, counts = {}, Counter()
    for _, user_id, item_id, rating in sorted(events):
        user = ("W", user_id)
        h = stored.get(("H", item_id))
        if h is not None:
            counts[user_id] += 1
            n = counts[user_id]
            w = vectors.get(user, stored.get(user, np.full(len(h), 0.5)))
            vectors[user] = w + 2 * (99 + n) ** -0.8 * (
                (rating - w @ h) * h - 0.1 * w / n
            )
    return vectors, counts


def k_core(pairs: Iterable[tuple], min_cells: int) -> list[tuple]:
    """Return the k-core as sorted ``(side, id, n_core_cells, n_cells)`` tuples."""
    core = set(pairs)
    total_counts = counts = degrees(core)
    while pruned := {
        cell for cell in core if any(counts[node] < min_cells for node in ends(cell))
    }:
        core -= pruned
        counts = degrees(core)
    return sorted((*node, count, total_counts[node]) for node, count in counts.items())


def components(pairs: Iterable[tuple]) -> list[tuple]:
    """Return connected components as sorted ``(side, id, component, n_users, n_items)`` tuples."""
    neighbors = defaultdict(set)
    for user, item in map(ends, pairs):
        neighbors[user].add(item)
        neighbors[item].add(user)
    rows, unvisited = [], set(neighbors)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - component
        ):
            component = component | frontier
        unvisited -= component
        user_ids = [id_ for side, id_ in component if side == "W"]
        summary = min(user_ids), len(user_ids), len(component) - len(user_ids)
        rows += [(*node, *summary) for node in component]
    return sorted(rows)
