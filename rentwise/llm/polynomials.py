"""Eigenvalues and eigenvectors of integer matrices by exact arithmetic.

The characteristic polynomial is computed modulo many primes, from a Hessenberg form of the matrix,
and put together by the Chinese remainder theorem.  All roots of a symmetric matrix's polynomial are
real, so the sign changes in its coefficients, shifted to a point, count the roots above that point
exactly.  Halving by these counts isolates a root, the polynomial's sign then narrows it down, and
inverse iteration in long decimals finds its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import log2

import numpy as np

#: Eigenvalues are found to this many bits, vectors with as many decimal digits as DIGITS.
BITS = 140
DIGITS = 100


def is_prime(number: int) -> bool:
    """Exact for odd numbers from 11 to 3.2 billion: no composite one passes for these four bases."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, number)
        if power != 1 and all(pow(power, 1 << i, number) != number - 1 for i in range(twos)):
            return False
    return True


def primes_for(bits: float) -> Iterator[int]:
    """Primes below 2**31, from the largest down, whose product has more than ``bits`` bits."""
    number = (1 << 31) + 1
    while bits >= 0:
        number -= 2
        if is_prime(number):
            bits -= log2(number)
            yield number


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, from the highest power down."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for column in range(size - 2):  # similar matrices share their polynomial
        below = column + 1
        found = np.flatnonzero(h[below:, column])
        if not len(found):
            continue
        pivot = below + found[0]
        h[[below, pivot]] = h[[pivot, below]]
        h[:, [below, pivot]] = h[:, [pivot, below]]
        factor = h[below + 1 :, column] * pow(int(h[below, column]), -1, prime) % prime
        h[below + 1 :] = (h[below + 1 :] - np.outer(factor, h[below]) % prime) % prime
        h[:, below] = (h[:, below] + (h[:, below + 1 :] * factor % prime).sum(axis=1)) % prime
    # the polynomial of each leading block, from those of the smaller ones; lowest power first
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    steps = np.ones(0, np.int64)  # products of the entries below the diagonal
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] -= h[k, k] * leading[k] % prime
        if k:
            steps = np.append(steps, 1) * h[k, k - 1] % prime
            weights = h[:k, k] * steps % prime
            leading[k + 1] -= (weights[:, None] * leading[:k] % prime).sum(axis=0)
        leading[k + 1] %= prime
    return leading[size, ::-1]


def coefficient_bits(matrix: np.ndarray) -> float:
    """A bound on the bits of the coefficients and their signs, if no eigenvalue is negative.

    The coefficients' sizes add up to the product of all eigenvalues plus one, which is largest for
    equal ones.
    """
    size = len(matrix)
    return 2 + size * log2(1 + -(-int(matrix.trace()) // size))


def from_remainders(remainders: dict[int, list[int]]) -> list[int]:
    """The smallest integers, of either sign, with these remainders for each prime."""
    product, values = 1, [0] * len(next(iter(remainders.values())))
    for prime, found in remainders.items():
        inverse = pow(product, -1, prime)
        values = [value + product * ((int(new) - value) * inverse % prime) for value, new in zip(values, found)]
        product *= prime
    return [value - product if 2 * value > product else value for value in values]


def roots_above(polynomial: list[int], point: int, scale: int) -> int:
    """How many roots, repeated ones included, are greater than ``point / 2**scale``; all must be real."""
    shifted = [value << scale * power for power, value in enumerate(polynomial)]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def sign_at(polynomial: list[int], point: int, scale: int) -> int:
    total = 0
    for power, value in enumerate(polynomial):
        total = total * point + (value << scale * power)
    return (total > 0) - (total < 0)


def isolated_root(polynomial: list[int], number: int) -> tuple[int, int, int, int]:
    """The root that is ``number``-th from above, which must be positive.

    Returns ``low``, ``scale``, ``above`` and ``count``: the root lies in ``(low, low + 1] / 2**scale``,
    as do ``count`` roots in all, and ``above`` roots are greater.  More than one stay together only if
    they agree in ``BITS`` bits.
    """
    low, high, scale = 0, 1, 0
    while roots_above(polynomial, high, 0) >= number:
        high *= 2
    above, inside = roots_above(polynomial, high, 0), 0
    inside = roots_above(polynomial, low, 0) - above
    while high - low > 1 or low.bit_length() < BITS:
        if high - low == 1:
            low, high, scale = 2 * low, 2 * high, scale + 1
        middle = (low + high) // 2
        if inside == 1:  # the polynomial is positive above its first root and changes its sign at each
            beyond = above + (sign_at(polynomial, middle, scale) == (-1) ** (above + 1))
        else:
            beyond = roots_above(polynomial, middle, scale)
        if beyond >= number:
            low, inside = middle, beyond - above
        else:
            high, inside, above = middle, inside - (beyond - above), beyond
    return low, scale, above, inside


def eigenvectors(matrix: np.ndarray, value: Decimal, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors of a symmetric matrix for an eigenvalue of that multiplicity.

    Inverse iteration: solving with the nearly singular ``matrix - value`` leaves only its null space.
    """
    with localcontext() as context:
        context.prec = DIGITS
        size = len(matrix)
        decimals = np.frompyfunc(Decimal, 1, 1)
        lower = decimals(matrix.astype(object)) - decimals(np.eye(size, dtype=int).astype(object)) * value
        tiny = max(abs(value), Decimal(1)).scaleb(-DIGITS)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(lower[k:, k])))
            lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
            lower[k, k] = lower[k, k] or tiny
            lower[k + 1 :, k] /= lower[k, k]
            lower[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k, k + 1 :])
        start = np.random.default_rng(5).integers(1, 1000, (size, count)).astype(object)
        vectors = decimals(start)
        for _ in range(3):
            vectors = vectors[order]
            for k in range(1, size):
                vectors[k] -= lower[k, :k] @ vectors[:k]
            for k in range(size - 1, -1, -1):
                vectors[k] = (vectors[k] - lower[k, k + 1 :] @ vectors[k + 1 :]) / lower[k, k]
            for k in range(count):
                vectors[:, k] /= max(abs(x) for x in vectors[:, k])
                for j in [*range(k)] * 2:
                    vectors[:, k] -= vectors[:, j] * (vectors[:, j] @ vectors[:, k])
                vectors[:, k] /= (vectors[:, k] @ vectors[:, k]).sqrt()
        return vectors
