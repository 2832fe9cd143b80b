"""A blocked Gibbs step for the Pitman-Yor Chinese restaurant process that resamples each dish's table count.

Predictions depend on the seating arrangement only through these counts. Given the restaurant's ``other_tables`` and
the dish's parent probability ``parent_prob``, its ``c`` customers occupy ``t`` tables with probability proportional to

    S(c, t) * product over i < t of (strength + discount * (other_tables + i)) * parent_prob

where the generalised Stirling number ``S`` sums over all seating arrangements (Teh, 2006; Buntine and Hutter, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TABULATED = 512
_CELLS_PER_STEP = 2**15


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                f"need a discount between 0 and 1 and a positive strength, got {self}"
            )

    def new_table_mass(self, tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalized probability of a new table, given the number of occupied ``tables``."""
        return self.strength + self.discount * tables

    def draw_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_prob: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a new table count for each dish. Dishes are processed in buckets of similar customer count."""
        tables = np.ones_like(customers)
        log_stirling = self._log_stirling().T.copy()
        for width in 2 ** np.arange(1, _TABULATED.bit_length()):
            bucket = np.flatnonzero((width // 2 < customers) & (customers <= width))
            step = _CELLS_PER_STEP // width
            for idx in np.split(bucket, range(step, len(bucket), step)):
                log_mass = np.log(
                    self.new_table_mass(other_tables[idx] + np.arange(width)[:, None])
                    * parent_prob[idx]
                )
                log_weights = log_stirling[1 : width + 1].take(
                    customers[idx], axis=1
                ) + log_mass.cumsum(axis=0)
                cumulative = np.exp(
                    log_weights - log_weights.max(axis=0), dtype=np.float32
                ).cumsum(axis=0)
                tables[idx] += (
                    cumulative < rng.random(len(idx), np.float32) * cumulative[-1]
                ).sum(axis=0)
        is_large = customers > _TABULATED
        tables[is_large] = self._draw_crowded(
            customers[is_large], other_tables[is_large], parent_prob[is_large], rng
        )
        return tables

    def _log_stirling(self) -> np.ndarray:
        """Tabulate ``S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)`` in log space."""
        log_s = np.full((_TABULATED + 1, _TABULATED + 1), -np.inf)
        np.fill_diagonal(log_s, 0.0)
        for c in range(1, _TABULATED):
            log_coeff = np.log(c - self.discount * np.arange(1, c + 1))
            log_s[c + 1, 1 : c + 1] = np.logaddexp(
                log_s[c, :c], log_s[c, 1 : c + 1] + log_coeff
            )
        return log_s

    def _draw_crowded(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_prob: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample from a saddle-point normal approximation for customer counts beyond the Stirling lookup table.

        Table sizes have the generating function ``g(z) = 1 - (1 - z) ** discount``; ``log_gap`` is ``log(1 - z)``.
        """
        d = self.discount
        low = np.full(len(customers), -300.0)
        high = np.zeros(len(customers))
        for _ in range(60):
            log_gap = (low + high) / 2
            z, g = -np.expm1(log_gap), -np.expm1(d * log_gap)
            mode = customers * g * np.exp((1 - d) * log_gap) / (d * z)
            mode_too_low = self.new_table_mass(
                other_tables + mode
            ) * parent_prob * g > d * (mode - 1)
            low = np.where(mode_too_low, log_gap, low)
            high = np.where(mode_too_low, high, log_gap)
        variance = np.maximum(
            mode - customers / (1 + (1 - d) * z / np.exp(log_gap)) - 1, 1e-9
        )
        precision = np.maximum(
            1 / variance - d / self.new_table_mass(other_tables + mode), 1 / mode**2
        )
        return np.clip(np.rint(rng.normal(mode, precision**-0.5)), 1, customers)
