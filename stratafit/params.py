"""Hyperparameters for a training run."""

import math
from dataclasses import dataclass, replace
from numbers import Integral, Real
from typing import TypeVar

Count = TypeVar("Count")

GUARDS = ("objective", "sse")
DEGREE_SCOPES = ("block", "global")


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters, validated on creation. Invalid values raise ``ValueError``.

    A cell with value ``v`` updates its user vector ``w`` and its item vector ``h`` simultaneously
    from their previous values, where ``e = v - w.h`` and ``s`` is the step size::

        w += 2s (e h - reg w / n_u)
        h += 2s (e w - reg h / n_i)

    Attributes:
        rank: Number of latent factors per vector.
        num_blocks: Number of blocks per axis, which is also the number of strata in an epoch.
        epochs: Number of passes over the cells, or the maximum for trainers with early stopping.
        beta: Decay exponent. The step size is ``gain * (tau + t) ** -beta`` after ``t`` updates.
        reg: Weight of the L2 penalty.
        tau: Offset added to the update count to limit the initial step sizes.
        gain: Step size multiplier.
        seed: Random seed for vector initialization and training order.
        degree_scope: Scope in which ``n_u`` and ``n_i`` count an id's cells. With ``block`` an id
            is regularized once per block that it occurs in, with ``global`` once per epoch.
        guard: The block loss that every update must reduce, ``objective`` or ``sse``. The first
            update that does not is rolled back and ends the current pass over that block.
            ``None`` accepts all updates.
        max_id: If set, input with a larger id is rejected. Positional output has a vector for every
            id up to the largest, so a single outlier id can make it arbitrarily large.
    """

    rank: int = 4
    num_blocks: int = 7
    epochs: int = 2
    beta: float = 0.8
    reg: float = 0.1
    tau: float = 100.0
    gain: float = 1.0
    seed: int = 42
    degree_scope: str = "block"
    guard: str | None = None
    max_id: int | None = None

    def __post_init__(self) -> None:
        rules = {
            "rank": (_is_int_at_least(self.rank, 1), "an integer of at least 1"),
            "num_blocks": (
                _is_int_at_least(self.num_blocks, 1),
                "an integer of at least 1",
            ),
            "epochs": (_is_int_at_least(self.epochs, 0), "an integer of at least 0"),
            "seed": (_is_int_at_least(self.seed, 0), "an integer of at least 0"),
            "beta": (_is_finite(self.beta) and self.beta >= 0, "finite and at least 0"),
            "reg": (_is_finite(self.reg) and self.reg >= 0, "finite and at least 0"),
            "tau": (_is_finite(self.tau) and self.tau > 0, "finite and above 0"),
            "gain": (_is_finite(self.gain) and self.gain > 0, "finite and above 0"),
            "degree_scope": (
                self.degree_scope in DEGREE_SCOPES,
                f"one of {DEGREE_SCOPES}",
            ),
            "guard": (self.guard in (None, *GUARDS), f"None or one of {GUARDS}"),
            "max_id": (
                self.max_id is None or _is_int_at_least(self.max_id, 1),
                "None or at least 1",
            ),
        }
        errors = [
            f"{name} must be {expected}, got {getattr(self, name)!r}"
            for name, (is_valid, expected) in rules.items()
            if not is_valid
        ]
        if errors:
            raise ValueError("; ".join(errors))

    def step_at(self, t: Count) -> Count:
        """Return the step size after ``t`` updates, given a number, NumPy array or Spark column."""
        return self.gain * (float(self.tau) + t) ** -self.beta

    def with_constant_step(self, step_size: float) -> "TrainingParams":
        """Return a copy with a constant step size."""
        return replace(self, beta=0.0, gain=step_size)

    def with_halving_step(
        self, initial_step: float, half_life: float
    ) -> "TrainingParams":
        """Return a copy whose step size is half of ``initial_step`` after ``half_life`` updates."""
        return replace(self, beta=1.0, tau=half_life, gain=initial_step * half_life)


def _is_int_at_least(value: object, minimum: int) -> bool:
    return isinstance(value, Integral) and value >= minimum


def _is_finite(value: object) -> bool:
    return isinstance(value, Real) and math.isfinite(value)
