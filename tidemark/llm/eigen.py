"""Leading eigenvectors of a large symmetric operator that is only known by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A residual of so much of the largest eigenvalue is rounding.
TOLERANCE = 1e-13
#: Products that each correction equation takes.
INNER_STEPS = 5
#: Directions in the search space before it is cut back to its best.
MOST_DIRECTIONS = 96
MOST_ROUNDS = 1000

Product = Callable[[np.ndarray], np.ndarray]


def _new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the vectors add to the basis, without what is rounding only."""
    kept = []
    for vector in vectors.T:
        size = np.linalg.norm(vector)
        if not size:
            continue
        vector = vector / size
        held = np.column_stack([basis, *kept])
        for _ in range(3):
            vector = vector - held @ (held.T @ vector)
            left = np.linalg.norm(vector)
            if left < 1e-10:
                break
            vector = vector / left
        else:
            kept.append(vector)
    return np.column_stack(kept) if kept else np.empty((len(basis), 0))


def _corrections(product: Product, values: np.ndarray, residuals: np.ndarray, outside: list[np.ndarray]) -> np.ndarray:
    """MINRES on each pair's correction equation, projected to the outside of its known vectors.

    The equations take their steps together, so each step is one product. The
    few Krylov vectors are kept and the residual is made least over their span.
    """

    def project(column: int, vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - outside[column] @ (outside[column].T @ vector)
        return vector

    count = len(values)
    right = np.column_stack([project(k, -residuals[:, k]) for k in range(count)])
    sizes = np.linalg.norm(right, axis=0)
    krylov = [right / np.where(sizes > 0, sizes, 1)]
    images = np.zeros((count, INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        turned = product(krylov[-1]) - krylov[-1] * values
        following = np.zeros_like(turned)
        for k in range(count):
            vector = project(k, turned[:, k])
            for _ in range(2):
                for earlier, known in enumerate(krylov):
                    part = known[:, k] @ vector
                    images[k, earlier, step] += part
                    vector = vector - part * known[:, k]
            size = np.linalg.norm(vector)
            if size > 1e-12 * np.abs(values).max():
                images[k, step + 1, step] = size
                following[:, k] = vector / size
        krylov.append(following)
    solved = []
    for k in range(count):
        wanted = np.zeros(INNER_STEPS + 1)
        wanted[0] = sizes[k]
        weights = np.linalg.lstsq(images[k], wanted, rcond=None)[0]
        solved.append(sum(w * v[:, k] for w, v in zip(weights, krylov)))
    return np.column_stack(solved)


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, by a block Jacobi-Davidson iteration.

    product multiplies the operator with the columns of a matrix. Each round finds
    the best approximations in the search space (Rayleigh-Ritz) and widens it by
    corrections for those whose residual isn't rounding yet. The others are locked:
    they get no corrections, and the equations of the rest leave them out. One
    random direction comes along, so that no eigenvector stays out of sight.
    An eigenvector's largest entry is positive.
    """
    count = min(count, size)
    random = np.random.default_rng(7)
    basis = _new_directions(random.normal(size=(size, min(size, 2 * count))), np.empty((size, 0)))
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, turned = basis @ turn, images @ turn
        residuals = turned[:, :count] - vectors[:, :count] * values[:count]
        open_ = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(abs(values[0]), np.finfo(float).tiny)
        if basis.shape[1] == size or not open_.any():
            found = vectors[:, :count]
            return values[:count], found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(count)])
        if basis.shape[1] + count + 1 > MOST_DIRECTIONS:
            kept = min(3 * count, MOST_DIRECTIONS // 2)
            basis, images = vectors[:, :kept], turned[:, :kept]
        wanted = np.flatnonzero(open_)
        locked = vectors[:, :count][:, ~open_]
        outside = [np.column_stack([locked, vectors[:, k]]) for k in wanted]
        more = _corrections(product, values[wanted], residuals[:, wanted], outside)
        new = _new_directions(np.column_stack([more, random.normal(size=size)]), basis)
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    raise ArithmeticError(f"{int(open_.sum())} of {count} eigenvectors didn't converge in {MOST_ROUNDS} rounds")
