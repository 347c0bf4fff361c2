"""Conditional draws for Gibbs sampling of Chinese restaurant process seating arrangements.

Predictions depend on a seating only through the number of tables t that serve a dish to its c customers. In a
restaurant with discount d, strength s and T tables, draw the auxiliary variable x ~ Gamma(s / d + T). Given x, the
dishes are independent: P(t) is proportional to S(c, t) (d x p)^t, where p is the parent's probability of the dish
and S are the generalised Stirling numbers, which sum the weights of all seatings of c customers at t tables.

Random numbers are derived by hashing a key and a salt, so the chain is deterministic across task retries and
independent of partitioning.
"""

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

from blotter.llm.arrays import find_run_starts

# The conditional is enumerated exactly up to this many customers. Larger counts use a normal approximation.
MAX_EXACT_CUSTOMERS = 128


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each key."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def uniform(keys: np.ndarray, salt: str) -> np.ndarray:
    """Return a uniform variate in the open interval (0, 1) for each key. Different salts give independent draws."""
    return (
        (splitmix64(keys + np.uint64(xxh3_64_intdigest(salt.encode()))) >> 12) + 0.5
    ) / 2**52


def normal(keys: np.ndarray, salt: str) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(uniform(keys, f"{salt} radius")))
    return radius * np.cos(2 * np.pi * uniform(keys, f"{salt} angle"))


def sample_gamma(shape: np.ndarray, keys: np.ndarray, salt: str) -> np.ndarray:
    """Draw gamma variates using Marsaglia-Tsang rejection sampling. Requires `shape` >= 1."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    attempt = 0
    while len(pending):
        shifted_shape = shape[pending] - 1 / 3
        z = normal(keys[pending], f"{salt} {attempt}")
        factor = np.maximum(1 + z / np.sqrt(9 * shifted_shape), 1e-30) ** 3
        samples[pending] = shifted_shape * factor
        log_accept_prob = z**2 / 2 + shifted_shape * (1 - factor + np.log(factor))
        pending = pending[
            np.log(uniform(keys[pending], f"{salt} {attempt}")) >= log_accept_prob
        ]
        attempt = attempt + 1
    return samples


def sample_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    keys: np.ndarray,
    salt: str,
):
    """Sample each dish's table count, where `table_weight` is d x p. The count is fixed for under two customers."""
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    uniforms = uniform(keys[exact_idx], salt)
    log_table_weight = np.log(table_weight[exact_idx])
    starts = find_run_starts(customers[exact_idx])
    for start, end in zip(starts, [*starts[1:], len(exact_idx)]):
        n_customers = customers[exact_idx[start]]
        support = np.arange(1, n_customers + 1)[:, None]
        log_weights = (
            log_stirling(discount)[n_customers, support]
            + support * log_table_weight[start:end]
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[exact_idx[start:end]] = 1 + (
            cumulative < uniforms[start:end] * cumulative[-1]
        ).sum(axis=0)

    if len(approx_idx := np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)):
        mean, variance = _table_moments(
            customers[approx_idx], table_weight[approx_idx], discount
        )
        tables[approx_idx] = np.clip(
            np.rint(mean + np.sqrt(variance) * normal(keys[approx_idx], salt)),
            1,
            customers[approx_idx],
        )
    return tables


@cache
def log_stirling(discount: float, size: int = MAX_EXACT_CUSTOMERS) -> np.ndarray:
    """Tabulate log S(c, t). Each new customer opens a table or joins one of the t tables with total weight c - d t."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[0, 0] = 0
    for n_seated in range(size):
        join_term = log_s[n_seated, 1 : n_seated + 1] + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_s[n_seated + 1, 1 : n_seated + 2] = np.logaddexp(
            log_s[n_seated, : n_seated + 1], np.append(join_term, -np.inf)
        )
    return log_s


def _table_moments(
    customers: np.ndarray, table_weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the saddle-point approximation to the mean and variance of the table count t.

    The numbers of tables of each size k are independent Poisson variables, exponentially tilted by z^k so that
    the expected number of customers is c, and then conditioned on that total.
    """
    target = np.log(customers / table_weight)
    log_odds = np.where(target > 0, target / (1 - discount), target)
    for _ in range(8):
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        log_odds -= (log_z + (discount - 1) * log_one_minus_z - target) / (
            1 - discount * np.exp(log_z)
        )
    z = np.exp(log_z)
    poisson_mean = -table_weight / discount * np.expm1(discount * log_one_minus_z)
    variance = poisson_mean - customers * np.exp(log_one_minus_z) / (1 - discount * z)
    # When z is close to 1, one large table holds most customers, in addition to the tables from the Poisson counts.
    return poisson_mean + z, np.maximum(variance, 0)
